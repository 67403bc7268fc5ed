"""English words and word parts, then words of software documentation, each about most common first."""

WORDS = """
the and that for you with con was pro are com not from have this can his has but wor all will whe they int out who
their more one said your cont which about were had comp would off res man per other been like dis any app them her
there year some when than over also part bec time what new get just into people pre its rec work she our him only spe
acc how after att play could first act comm bet two back under may des most did add inc pol again know need cons want
see even ind these use because now make then every sec inv supp look where years diff should rem rel def right through
way don ass reg very includ imp sub being does down many call dec before well much those such end long think bel own
prov set show pres say eff inst ent good start made hel mon last stud min col mod count fin str point sur used same
differe while game sim inter report produ still here world though num ret ref trans take conf going americ spec hand
between ear against high exp ins help requ found person great sign somet ser run ter follow det find mem ext team
system lead around govern cur cour car law read real support really fact day both serv three wom med exper each che
cre rep grou met says during fam happ char gener cor offic too inf public prog war power few loc different state head
poss stat val iss cle expl another child since life develop dep pass turn resp second disc something comple fil month
government without leg dist put quest prot never level art things might effect contro cent allow belie incre feel
result lot fun contin using big ask best opp number must direct open post come seem week far tra pri place form told
trump stand next soc pur let little hum commun mark information bus invest hard import appro test tri rest full care
case less partic list top adv dem home left better data attack proble beh bro build main including got interest keep
eas class var small ide rece polit mov plan percent camp pay unt didn pos process program name four return called move
group bre men cap dri pat current pop always mil women old near free design change chang vis book kill away able
country const order million oper thing why school mar aff days ann prof health sol already charact friend least prom
hist est tell talk until later view word cost enough give united techn par large win important doesn business clear
rese equ american expect occ kind mean past dev bas organ del perform story season claim came within line project
control air money family making bit police happen vers sit sure appear light water times grow company example conc
fore actually ever tax major often human job available record sing news econom following hour sex desc become took
having product means hop cho certain non deal side reason elect official possible hold city sever children once activ
night john done lim working body whether author proper seen fac cond course event eng pot intern short god orig dam
press doing protect thought question several given fund went arg polic meet creat states games understand makes won
htt love complete account ident others prob young along according yet members among employ invol low hig likely ant
russ ben rele president access euro known early fight sent today market based strong deb problem death social campaign
mus saf months viol five stre players success present sugg particular try suggest christ priv crit land local aut mult
political asked former close pract york getting across comb believe toget together individual face value area writ vot
key mom anything experience mind future cut tot video investig net impro connect redu above fre europe amount either
milit anal fail special black looking fire almost study miss tre community media food comes university single half
republic started quick issue else consider taken true trad ago mess added bad fav similar character house reported
type however targ entire history live trying discuss har self room fall isn idea sound someone foc object player
rather service mor nothing provide party exist mag rul behind sum applic function front series tem typ opt points
below specific previous pret custom court repl whole treat probably learn version check cal benef doc deter enc super
address vict meas field signific feat common begin bring action describ indust wanted attempt due shall six step pub
himself cop dest stop lab hours create further america dou north national taking red research break space recent
general hit period everything phys saying cou cult coun include position canad imm pick compl matter compet sen cannot
init relations bar vol ground security upd concern white seems announ fig stri sus watch wind itself mass abs pack
outside anim pain manag sept jan foot third mot evidence threat decl item represent significant simply longer file
ener dom upon themselves coming quite difficult woman necess text require military review respons subject instead
issues gen minutes weap code higher ste page students method aug policy exec accept words final changes democr friends
respect compan damage neg total needs agre development age results gun obama rights brit running wasn port rate pretty
target saw circ works everyone pie rad block walk aust south shows site risk inj chall began dav size decision larg
jud continue oct parent easy drug sense energy associ girl request soon host material moment answ especially norm
services role cred mat log clinton office charg track heart ball personal building increase needed lost became groups
wrote prop dead http webs inside wrong statement film music share release forward stay comput original card cand div
favor cases section leave washington required king countries german questions prim cell shoot anyone west affect
online israel september ability content reve laun indic force sold soft companies article aud rev educ playing held
released federal administ interview install received source serious created cause immedi defin department late speak
legal weeks model pred exact takes regard opportun price apr ord problems leaders deep pers contract relationship base
consum potential langu relig link lower june fem contact ill mother estab march china squ provided average exam
perfect tou buy shot collect phot played surpr officials simple industry hands pull round user range private ways mich
veh except terms dragon den performance bill environment exc worth pict chance speed alleg japan match stru living
struct separ response enjoy via member tool ang offer turned july recently star cong blood hope comment arri particip
gave select killed goes coll impact august boy felt expected image prevent involved eyes quickly behav led candid
earlier focus popular sett various levels road heard mis users san improve father search profess knew loss events
billion cover bott areas twitter gets google vote nearly included recogn happened hot whose civil suff syri respond
hon features economic april technology option purch lat recomm training effects fast occur website email sens oil
influ currently sch goal scient conv decided travel mention election phone looks situation hor quality table staff
tried addition box lack wide mid board anti dig dro slow path worked pen engine looked victim property introdu execut
color network date extra sle wond reports austral capital ens command allowed prep capt numbers fair reach broad
couple feb screen lives prior congress approach emer built repe rules pal financial considered brought products visit
document conduct completely calif written draw published secret facebook sexual thous ess standard arm fell foreign
friday regular increased usually demon dark additional production international race mach huge town attention terror
meeting park arrest fear extreme workers directly population october january david cross message nation poll answer
carry russia hear natural dog trade subst multiple afric fans sort global wed achie language tal necessary details
sund sil medical und monday ver hill receive morning bank sat device center safe ple canada systems assist surv battle
paper growth cast plans parts wall movement practice display sometimes paul yes son avoid jew towards kore talking
correct spent term wants doub forces please november ones immediately russian deg parents americans shown conditions
stuff reb includes sam experien announced republican determin described county door changed neigh clean pan december
european club tuesday paid attacks characters alone director load rout california finally rac contr exactly islam
nature career latest convers weight note teams green hundred streng consist regul lic ten costs independ normal hom
obvious swe ready implement song interesting giving sunday etc middle remember max yourself demand treatment danger
guy british physical related remain couldn refer citiz inn street stra easily clos uses write leader reading autom
legisl gold designed beaut tex appears strugg rom choice particularly london allows difference wednesday although
relative application aren myself imag dise society frequ english poor writing seven starting bud print crim gives cool
thinking save limited meaning jack nice gas eight feet effort ign opin brain thursday wouldn touch studies computer
investigation increasing store comments bal doll liber wife laws modern administration opportunity sal powerful claims
earth title esc beyond camer sell appl unf violence east compared options throughout files james detail piece named
education drive items student throw scene complex prec concept status died knowledge beginning certainly guys slight
fine fat perhaps income https majority greater feed safety unique gone showed histor counter leading send donald
defense muslim continued provides prison happy economy trust weapons analysis science figure disapp software ult
officers remains india psych cat observ stage enter passed despite movie voice toward region values mount officer hous
sun lay tur pressure books sand reasons activity senate calls letter rob choose types platform quarter maybe moving
lif som patients truth charge cele rock credit moved names straight feature rule sche michael click angel iraq
saturday aware pattern grad associated style stories individuals summer arch texas fully mill followed indian february
jobs seemed reality lines measure brother growing ban estim cry mechan windows rates positive culture map william mart
altern coach kids journal corpor false web sleep contain sto bed rich chinese pun meant notice favorite condition
purpose organization challeng manufact susp critic mer mist tor larger advant resear actions kept aim benefits actual
vehicle chief efforts league wait adult overall speech highly female error effective encour failed conserv programs
trou ahead crime location iran behavior rare emb caused ship active contribut acqu reflect firm birth clearly emot
agency memory biggest rap basic band suspect mac spread rober demonstr absolute places impl cards destroy virt
appeared beg temper length blog integ resources spot forced thousands minister qual french generally drink thus
appropri whom eye college ensure apparent religious minor tro primary developed peace skin blue families apply inform
smith limit resist conflic twe tom liter hair eventually pus helped agg apple fit prem sales seconds strength feeling
tour knows exerc somew spokes ideas regist propos launch bottom script rat jer whatever mode agree sources initial
restrict wonder burn nor reached categ cook promot male climate fix alleged images schools drop stream previously pet
double default rank council weapon stock analy picture century citizens onto expand hero wild update customers lik
criminal christian leaving otherwise basis ber recommend floor crowd central dream download confir thom window happens
unit tend spl becomes fighting predict heavy fan spend adop ham football transfer bur therefore mission noted assum
disease edit progress brown adding raised tick seeing agreement server wat debate supposed largest successful
democratic jump syria owners offers shooting effic haven defend beat records scen employees devices commer mex benefit
illeg surface harm alex shut lose challenge station intelligence accur flor requires mal hospital spirit offered
produce creating cris ended daily voters smart lord internet circum extremely opinion gain useful budget comfort
background episode enemy trial establish continues showing union posted eat rise germany signed vill grand england
projects conference responsible arab learned george returned australia brief brand highest train commission nom mut
incident nuclear micro charges adjust prices draft runs candidate management phil teach understanding separate
instance eth unless operations faith church config activities traditional direction machine surround push easier
argument spending theory calling der influence commit photo unc disp wish revealed enforce committee chem miles
interested solution removed compar plant achieve advantage slightly placed mad tim cru mostly negative setting
produced mur connection driver executive assault born structure reduce decades ded join disco die assess goals senior
que parties learning camera skills celebr franc existing willing critical serve cold species animals bay older teacher
prefer thread matt manager professional notes fresh doubt opened guess sequ explain attract string context republicans
solid cities asking random florida depend scott mentioned claimed definitely core opening believed lou holding ice
brow authorities score cells transl neighbor remove district worse concerns presidential policies hall hus independent
justice protection sudden jes bul strategy girls missing dat politics spell graph labor kick itunes steps smaller roll
researchers closed transport lawy chicago aspect none marriage elements dram hearing supported testing massive stick
guard border copy owner digital task incred france breat issued western detect partners shared cancer explained heat
investment wood tools belief crisis operation contains express amb usa finding funding established degree dangerous
freedom catch presence authority button consequ valid weak starts reference collection beautiful tells waiting
providing democrats daughter master purposes japanese equal turns documents watching ran reject korea victims witness
reform occup caught traffic models served batter secretary agreed truly units mike variety amazing confirmed entirely
purchase element cash determine cars views drugs covered mere multi mix unlike stopped sem gal wel johnson skill
becoming appropriate weekend sites animal scale charged instruct methods cert judge dollars standing debt driving
edition album commercial discovered output hillary carol abuse switch annual stated residents allowing factors fuck
occurred injury insurance repeated arms construction fle forms mcc mental equipment fant discussion regarding chair
proceed murder supply input wealth proced nfl institute putting located kid princ clot telling proposed funds baby
spoke earn exchange lin pair arrested killing identified mobile thanks hundreds chris trend electric wil restaur trig
nine bomb coverage appeal robert sup finished flow deliver calcul photos pieces appre rough partner concerned
suggested herself corner husband atl balance sounds arr millions radio satisf combat gree fuel distance tests decre
managed tit measures attend jose nov generation advoc conversation sky frank gender concent carried virgin arrived
failure minimum worst keeping intended illegal subsc determined trip raise feels package fra symb farm reduced clin
hyp mary novel capacity impossible plays fram ing communities fbi bon strateg interests conflict requirements sac
operating committed relatively afford identity decisions accused victory seek tight initi humans familiar audience
internal sides dim conclud appoint enforcement jim association circumst canadian joined differences los protest twice
glass army expression decide planning handle microsoft maximum sea eval helps bound mouth standards clim fox bug
ukrain jones planet winning faster spect broken defined healthy competition island announce cup client possibly finish
crew reserv editor hate sale controvers pages numer opposition refuge flight apart africa applications palest gar upgr
shape speaking worry britain hun introduced diet functions jeff stress accounts guarant honest tree african bush fif
exercise scientists legislation spr survey maintain flo leadership islamic magic prime figures absolutely fourth
presented alcohol grab vari quant plus alternative pil approx objects android significantly acknow mont uns negoti
television jewish motor appearance sitting strike fold louis belong mort prepared indeed rent advice changing listed
launched peter lived mel supreme sets philos applied housing odd sust powers thr remaining causes manner suggests ends
dun gay termin angeles scientific coal thomas sym minute leaves completed focused monitor vehicles affected construct
follows ton homes elim largely joe votes businesses foundation yards materials guide closer sports taxes decade vir
dropped delay secure treated filed van mir column rot consult entry marijuana apparently increases specifically tele
religion frame lee helping edge organizations bigger boost row rid stret vision wearing appreci award factor territ
param enemies accident martin ath hell forg veter medic stars expensive acad lock format soldiers agent responsibility
rapid tough jesus believes wear bob warm hasn univers mos patient mexico sanders happening bought soul harry seat
revolution ring offensive returns videos discl famous river candidates percentage visual thank trouble prove enh
connected possibility expert library fellow dry signs quiet pure filled unable vast identify carolina prote fish
circumstances bodies developing experienced substant domestic combined chemical pool egg hurt markets conservative
supporters agencies temperature conducted pulled fol advance license jon imagine fixed incor surprise craft jul dial
relevant entered leads pictures alt paying updates greatest height heav listen capable perspect offering bright suppl
virginia planned pit sweet typically francisco prospect dan teen sched hol scr lots newsp forget ryan severe suit
correspond explos flag prin deploy thoughts matters adapt ari fill forth payment spring losing bringing distribution
israeli combination plenty haw perman tow seeking examples classes beer moves panel properly ris plug estimated
defensive pregn instit volume positions links transform ceo cas opponent tweet shop fly talks bag aid plants attorney
begins myster environmental storage marg ske metal ordered remained loved prompt updated experts walking ancient
performed neither manufacture pak selected mine ultimately explan label syn meat giant wars adm interpret evening evil
boston bitcoin amazon obviously advanced weather symbol sole potentially originally deck stood youth bern basically
involve aircraft confirm messages richard kit prohib vulner existence turning desire flat ment neighborhood lake
pointed innov professor expressed session bare diss cath doctor rub charl writer oblig recorded broke orders motion
immigration contrast batt excellent technical tun cloud creation strange auth fort extent rain sample accepted tact
fired stands boot statements versions selling weren experiment retail depart bond reaction syrian pac resolution react
approved replace tack sport chain emergency palestin automatically route banks paris grew coord subs corporate
selection slowly egypt colle attempts findings index shock dynam cart storm essential reasonable subsequ considering
married illust numerous seriously referred consistent facts accompl revenue passing gather optim unknown opportunities
browser wal reporting suddenly surprising somewhat challenges settings experiences cann receiving joint cultural ast
bull facing boss instr increasingly shift streets williams lie laugh adults customer obtained supporting detailed
picked kim wire sight developers persons sad warning boys bird observed zone channel refused suc spokesman sher acts
struggle discrim category realize employee afghan guns steve thick fairly surve troops agents battery motiv flu
confident empty phen sector excited remote destroyed moral ron dress bat lit shouldn sympt toronto carbon installed
violent solar practices ride penn improved audio behavi eating properties anywhere blow jackson proud plane square
proof talked sister holds resident resistance split prosecut confidence cuts exception zero copyright totally
australian sick household fees drivers necessarily regulations perspective escape surprised vac emphas champions narr
heads causing targets afternoon adds usual withd articles injured manage explains diagn linked discussed explo
occasion opposite faces denied knight nut approximately disappoint voting iii institutions drag nearby guilty conver
reward philosoph apps upper advert snow frust ourselves dismiss cere signal crimes saud sufficient hen historical pin
succeed tradition cro description widely wave definition jews cycle refere brings alive frequently intention privacy
christmas rail cooper tested comfortable delivered depth gop writes assets sav transition artist lob components walked
root participants noticed resc nav importance assert injuries registered intent missed sentence assistance database
buildings classic thinks ohio fee effectively facility bear chapter dogs columb latter admitted georg posts lawyer
equival mand controlled andrew menu protected administr rein sar amounts native moon represents abandon carrying tank
declared hat punish universe rod infrastructure opposed hardware coffee owned describe portion atmosp governments
depending offense trick desk valley sov movies remark mail conscious ruling replaced renew shots armed constant taste
realized buff efficient communication flood consequences anyway iron evolution relationships proposal collabor knowing
supports controls merely athlet fashion gift era kinds korean legit essentially therap suffered hur promise excess
overw houston stores olymp journey requests consumers tiny isol crash emotional goods elected moder linux blocks
elections broadcast cheap nations seasons waste fields profile authors gra deaths vacc formed ongoing muslims assume
ukraine coast voted michigan flex welcome locations buying architect harder cub interface restaurant discover exceed
favour duty pitch responded extended medium magazine limits gall external younger remind immediate hidden volunte
simpl phase plot exposure expansion pushed ell marketing hits gro scot stim iphone narrow getty turkey perfectly
enable precise regime shif compens chosen ken trees recommended ren kenn arguments exists bike breaking crazy virtual
permission consumer closely hopes array labour spons ire pow readers employment creature resulting accurate moments
argued ped sought suffering icon pra bonus acting comparison smooth nas joseph sending dealing attached sees typical
finds asia emails highlight confront unus topic adam ble understood mob dedicated songs tech rape aside grant argue
containing schedule liberal publicly heavily bes everybody swed femin facilities conven anx division cam stan explore
shares ideal plastic distinct seattle trading exhib initially thousand paragraph roughly www creative consumption
films obtain tall acknowled grown suicide watched surrounding pip flying java serving sho jail literally sir exposed
lies earned specified degrees centre sharing winter unw fewer somewhere attacked kir domain stronger penalty declined
neck fraud currency rising tab talent nba village legs acid hyd involving yesterday terrorist synt saudi visible
struck awesome drawn answers ram threats defeat vent holy rum youtube situations dna saved recip faced elig mistake
bell symptoms domin falling ending matches explanation anymore letters risks reportedly plate subjects attempted
unlikely dar colorado veget shel marked defe theme passion info shit poly component charles ireland doctors granted
paint honor smoke payments primarily kingdom deals scheduled fundamental protein newspaper clients feedback stretch
cock hotel queen sugar milk approval equivalent insert extension accomp constantly generated recognize vary soviet
patterns profession colors infect phenomen shell puts delivery processing lights brook industrial brazil luc somehow
proport politicians indicate hole techniques competitive phr campus aspects helpful shield trigger tort personally tag
keeps bench gap recovery profit mic colon strongly allegations reporters flash strict parking pakistan weird eric
regions jun intellect finger elev conclusion feelings extensive mixed neuro harass territory successfully ingred
overwhel layer allies bunch normally networks sacr cia chose opponents regardless franch pref bridge silver wage
radical manip gang decent uncle investors walls publish generate promote cutting chest drinking collected hoping embr
warned instructions gear criticism util counsel asian reduction teaching deeply estimates choices permanent fasc
tournament ray contained holly wake reveal processes isis blind steel carefully gaming houses truck scored occas sharp
afraid scheme decline pushing possession privile teachers yield davis rig daniel hide colleagues principles loud sin
stone taught terrible stuck implementation bbc api wheel repeatedly likes catholic bath noise northern magn fab ash
displ ticket murd alongside georgia cable wins upcoming survive inspired statistics yellow urban quarterback register
abilities variable contem thin gotten constit asks tail exciting spanish encourage commitment rally subsid spin
captured innoc allegedly artists electronic regional wra myth miller directed extract sorry vice wonderful ships kevin
activists arizona habit inqu abortion void explicit engaged angry rating frag worried obser apartment estate
constitution disag stephen immigrants folks targeted stead lib informed driven regularly basket principle stun roman
alert democracy represented diplom capture announcement lear hook purs refugees recognized hadn pilot returning trail
routine courts desper friendly italy pled breath studio impressive afghanistan fing downt rog fault nick rose southern
outcome elsewhere retire pounds communications loan ratio empire gonna invent promised dinner creates operate jordan
sustain incredible warrant lawsuit reviews ford featured forever poverty cnn laid filter creatures royal brad valuable
taylor liquid carl wilson incredibly solutions atmosphere blame nob putin respectively fifth governor purchased hack
intense origin define careful shoulder tied destruction nobody tip technique jur pok legend accord busy intel hang
surgery reprodu uniform scenes crypt recon scream adopted scores italian indicated entertain twenty engage pacific
smile personnel toler doors tone machines entering jersey forest horse complaint academic fruit wine pursu steven
licens clothes squad stable raw keys complicated absor funny relief lew chart drawing module salt resource bru
somebody participate muscle consent continuing guardian rear provision liked bra meetings tox convent auto recording
programming pic proved stab caption newly discipl greek passes guest acceler authent armor compat inches assign
prepare meg depends tracks lists alter eastern condem everywhere affili fought scope enjoyed aggressive recipe rarely
subsection frequency nic behalf sequence controversial comprom worker mainly algorith organized fake concluded chances
configuration withdraw fro brian tries samples bid golden photograph parliament contest signing zeal exit racial veg
reuters sword romney trib inner protocol miami shipping amendment howard jac princess usb anth surveillance apolog
fulf luck anticip winner unusual crack ties practical province priority describes branch porn turk enthus fighters
detroit judgment solve neutral palestinian hollywood advis reputation smell bread beach claiming genetic technologies
upgrade developer josh disney unex barely illness patch butt stupid dallas protests chat wing render greg recover
incorpor preced threatened spiritual fred advertising improvements errors sensitive navy cream exclusive comprehens
deleg conce remem structures stored budd academy temporary tickets possess contracts unp cig kat mountain captain
spain equally lands rejected transaction cos henry provisions gained directory raising sep console bom uncertain
measured plain seats dict estimate contributed episodes terrorism movements prev suffer nerv mainstream wolf franchise
demands agenda dozen clinical visited actor delic contribute inject listening premium irish assigned worldwide
narrative bowl relation covers certific grass engineering mars unemploy ven steal replied ultimate titles joy hyper
officially difficulty resulted viet barack restrictions beauty maps cruz electricity org burd violation usage permit
chron naturally thrown awoken alien kent rick pace poison tower formal genuine kil procedure trained crucial lets
champion writers connections okay rand encounter achieved checks assistant whenever clock borrow personality gains
commonly terr hypot rely tiss ridic oregon uncom vulnerable tony occurs vessel scotland discrimination subsequent
fantasy shadow testim boat marks ordinary representative petition adventure ignore philadelphia factory tasks
depression cogn eligible reducing striking dollar instrument philosophy moore avenue ruled mah scenario nasa enorm
debut tea absence tables chairman pump rapidly substantial santa saving afp minnesota recru assessment bron dynamic
furn propag accommod stack reven godd zealand brut perpet hardly sty transactions gate screens submitted languages
falls coc strikes deliber relax senator extrem disorder ios locked emissions shortly rival dust reaching jason satell
stations agric unfortunately applies anger compare aimed regulation jury airport sections prince medicine hitting
spark ads foods replacement chicken lowest minds involves arrang procedures bills improvement inev expectations
intellectual spaces mechanism tenn balt barrel static tips handling journalists comic nomine versus loop surf hunter
beliefs setup brew computers medal taxp displayed grav fiscal moscow kong cameras mrs hay aver kelly requirement
entitled elite divided heading copies losses vit bry ans steam reporter superior therapy peak lying gam responses
consideration bible loyal instant extend convicted founder convin oak scholars overse ark latin cpu substance minority
manufacturing attended appreciate guarantee ocean headed tape loose logic proven spir admit investigate requested
behaviour reader hung roles implemented blank serves jay cited repair critics shout fool producing rounds circle
prepar submit vital password publication prominent speaks bars deeper wid butter smoking indicates rus adj presum fur
polls secondary monster ownership arrive null thro kiss upset galaxy corruption hint greatly begun soil anton
maintenance dozens humanity alabama gathered attacking arbit wisconsin dance saint baseball contributions literature
exha bab container fallen websites bottle breast veteran interviews ale banned concerning expenses matthew columbia
entity reliable paralle christians opinions indu compete thorough employed establishment lawyers lind efficiency mask
disaster ages casual enabled emerged cabin registration fingers roster framework transportation awareness attempting
defence scan atlanta fucking answered kar categories rational cust robot correctly gif graphics grounds distributed
sanctions challenging ingredients invited founded brothers wages seed addresses iowa attitude mole discovery supplies
distingu recept vert swim yeah interact esp convinced objective dish downtown tomorrow survival settlement xbox ethnic
tok incent maintained breaks ont recognition welf addressed kansas virus whereas papers ministry pleasure acquired
duration calm nhl burning folder illinois goddess performing welfare enhance notion cannabis diego manchester covering
citizen phones raid ignored upload modified rooms suggesting clothing han austin heaven stages wedd phrase brill
providers silence aer platforms demonstrated interf races grade bow flavor historic colour viewed intervention
diversity periods reverse quote screw landing pill wet protesters repeat salary pennsylvania mayor kitchen featuring
museum fal servers anybody finance closing patri firms embarrass letting threw channels vegas sear fantastic swing
sheet variables spoken loaded footage unl phoenix throwing firing tracking width struggling monthly eggs hired stayed
allen stro turkish fabric dates pron basketball lucky arabia assumed affairs glad joining populations nose complaints
scoring mining visitors damaged characteristics pent flags execution joke testimony obst studied nintendo nbc lad moh
kernel overwhelming aged applicable roads commands offices tut receiver shopping abc entertainment reads employer
involvement anxiety roof democrat stats constitutional referring tackle backed hong ele ott defeated seemingly jenn
kurd gene discount clubs sid marsh eag beings introduction meal bang ranks collapse opens echo soph racist enormous
waves tap comprehensive roy farmers proportion designs negotiations virtually batman warn legitimate convention
consistently compensation punishment tie bureau philipp knife memories ross angle thunder rend counts educational
accessible drew trials preferred nev bin cow signature retired bytes neighb devast suspected capabilities revel cheese
failing heroes ghost appointed institution expanded monitoring podcast coalition stolen sab stops holiday intr lgbt
warming anderson producer accuracy marvel patrick mini overt membership exch removal dave adequ teeth emotion perm
solely extraord guidelines dying suspended premier anthony dad abandoned horror childhood campaigns lunch albert bone
tonight formation compe discussions jam criteria installation accomplish publisher rescue pocket bene assembly
parameters alexander concert shoes visiting recall bub rural concrete ros loans trem harris fate tired principal
sevent mood strategic diseases forum tempor headquarters guitar releases disabled unexpected unclear contrad
strategies passage improving reveals decrease annoy cyber photograp sed diverse encouraged conspiracy birds operator
handful classified dramatic investigators widespread collective journalist temperatures guid inspect missile manual
simultane ratings suck universal pharm disrupt statist walker undert las deny provider surviv mistakes node
massachusetts fails shirt nat waters ease scar contents contribution shr handed stability trave mirror weigh fiction
fed physically stake arc lewis demonstrate profits battles drives sony lawmakers protecting epa shame attach
representing obs utah incidents viewers mouse clar accordance bot innocent initiative spots conventional corporations
blocked refers buck topics underlying investigating pregnancy touchdown caller instances fears remarks mit experiments
judges stere participation jere weekly conversations pitt indiana infection settled strip hal dump sci les references
url wanting exclus gentle alliance lift cleveland ranked stadium deadly riding documentation greece lens gross dub amd
arrival desert supplement knee margin pir intake differently bits searching functional baltimore desired circuit lyn
minim drove hip pros utility concentration font amid revers interaction jurisd spells civilians entrance convert
controversy contrary packages progressive reserved samsung printed centers introduce kennedy odds surely independence
passengers loves espn facilit identical doct partnership confused wrest iraqi holes pregnant signals pulling graduate
nominee permitted oklahoma authorized alarm generations edward controller vik approached cance formula weakness ramp
brilliant accus homeless organic presentation bernie tong rush marx calculated devil sarah occasionally bullet hosp
promises hiv corporation sne accum terrorists consciousness drama nin utter assass gest abroad metab sorts flav
musical drops gre equality burden vig ceremony fighter actors align elder nsa representation ontario harassment symp
boxes manifest dies missions resolve followers asc silent timing prisoners kings approaches precisely keyboard funded
staying psychological mile leon barb wider atlantic till rome accompan flour pleased pointing inflation wedding
requiring qualified segment sizes corrupt celeb dreams checking preparing actively lux deputy transgender summary
inher yan knock lip impression celebrate slide guests clip savings legacy denver wounded pursue oxy semi obsc checked
dual elizabeth centuries evident unemployment mario intim biological soldier math gil bias dating mice tes meters
rocket certificate iranian grid rolling sweden tissue racism mystery examine stem sits hoped dialogue persu chronic
portland parallel scandal carries phenomenon retirement duties dose scroll sauce landscape championship reddit coin
overs posting fel bold focusing deemed recommendations stepped voter instagram moderate maryland restricted tob cir
collaps ought export drunk wise ancest frequent interpretation dependent coins bol justin fatal cooking confusion
custody morgan restaurants acknowledged ther genes tactics mexican vend hes noting cameron targeting credits emotions
representatives legislative removing tweeted carter forcing speaker males vietnam concepts voices jerusalem sant cul
lady hawai arts emperor slot athletes temple presc tons punch enact lobby picking lifetime cognitive consists festival
intellig dele lapt magical ruby imposed astron correl immune courses lean outcomes expense everyday acceptable
equipped orange dutch roberts disappear spawn lam deserve minimal nervous rook vancouver resign affordable gary arena
hanging implications maintaining guards derived executed theories quoted andre belg tears birthday spectrum
architecture recruit monsters gov destination attractive foss moreover presents reply cum delight affects donations
toy overcome beast investigations hunting sessions portray communicate comedy yang belt marine predicted importantly
remarkable eliminate bind advocates gaza charity caps fleet recre sleeping designated animation delayed tremend
curious lect innovation loading dispute nurs template appearances translation sake beneath inhib studying mas
perceived examined eager coaches imper produces municip girlfriend hire suitable inequ duke interior bruce analys
considerable forecast fert ballot instantly picks tent civilian inch logo cooperation walks investments imprison
legally gri threatening dismissed mcg harvard cbs roots discussing continu tai wik refuse managing synd professionals
guidance universities assemb anniversary dur transit restore explaining asset transferred burst cra meets
corresponding insisted surrounded tens lane coinc existed skept perception adopt satellite infant meanwhile tobacco
flesh beating gathering cultiv jonathan badly choosing contacted quit distur stir token functionality limitations meth
veterans trends wondering clark separated desp relating nik enthusi activist explosion insight convenient counterpart
tennessee simon overseas pride displays traveling hospitals defendant streaming berlin distribut antib chocolate
castle interrupt conversion bugs jean dean gameplay warren highlights irre nato balls demanding luke awarded
regulatory hart sour pixel fet automatic fer khan extraordinary python gpu sexually desktop antonio orient ears
manufacturers conviction garden satisfied inhab programme stomach coordin threshold rhet serial employers bother
brands ted pink furthermore usd landed producers healthcare dominant destro amended fits syd fights llc corp toxic
corn chel telephone pant mysterious witnesses questioned brexit endorse ridiculous prayer scientist aqu underground
ufc subscrib hosts err grants summon suspension guaranteed rice sean shin referendum fled shocked allah partly ignor
transmission homosexual hopefully lesson boards incorrect bacteria snap parad availability wisdom priest span
parameter convince safely converted olympic reserve healing inherent graham integrated pipeline applying embed charlie
cave consensus rewards html popularity electron integrity exclusively grace torture burned entreprene gym tam
administrative manufacturer vel isolated backup promoting commander flee russell forgotten missouri residence resemb
wand meaningful helic wealthy rifle expanding hamilton receives briefly stimul chip haz prize associate mild
propaganda anonymous struggled outrage beijing leather worlds broader tear proposals iter volunt speakers borders
figured simultaneously charging urged conj gordon documentary thompson tanks lessons outstanding volunteers spray
managers camps artificial bags compatible blade argues unfair offset directions disappointed viewing towns layers
rolled jumped attribute unnecess suppose nether buried sixth wound cycl mechanisms congressional agreements decor
closest mixture fluid scholar pist racing cheaper vertical helicop sacrifice violations anna beck dick composition
texture smartphone forb defending jeremy banking respective drinks bands liverpool grip openly reviewed verify cole
wales unpre shelter imperial gui dak suggestions explicitly slave blockchain competing promising soccer distract tokyo
accompanied identification invasion industries subtle survived flaw holl deficit tutorial arguing contemporary
integration tum hiding tan vin spokesperson emerging preparation prost suspects autonom dealt pear steady decreased
sovere gradually dirty barn dil calendar compliance chamber passenger sydney darkness defect packed gods harsh
algorithm oxygen visits kilomet kentucky killer divine nomination engines cats buffer phill traff tongue radiation
couples physics mck politically bloom worship mathemat sentenced disk optional babies seeds scottish thy hitler
recovered powder lips designer disorders courage chaos carrier routes engaging javascript unions federation tesla
completion privilege neur bones titled prosecutors engineer hearts penet bulk marketable preval poster attending
licensed tradable blast titan flame profound participating anime specify regarded sons merc experimental dungeon
comply seized constructed hosted scared islands bless blocking chips evac lighting neighbors beef uber occupied aims
additionally dramatically heal painting engineers quantity earnings stance dropping dressed justify ltd prompted scrut
speeds giants describing nowhere instruction entities inquiry pressed raises netflix outer amongst climb combine compr
significance remembered nevada tel warriors jane coup terminal tension wings ali naked mun gulf density dimin
desperate presidency unlock handled disappeared genre determination acknowledge capitalism painful curve bombs aaron
inspiration exhaust descript ritual chelsea promotion ward toss francis happiness beta strengthen buttons murray
kicked drone preventing retro cruel float filing bor rib styles cake builds epic stew outs solo preserve tub wright
bund traged occasional interactions owns hockey logical expend escal griff crown stopping excuse operated reaches
malays pollution brooklyn delete hash shorter horm prohibited intensity alan liability neighbour fires revolutionary
orleans dawn settle execute spokeswoman lifestyle clicking nazi trailer mountains damn pressing bail thirty electrical
demanded backing mothers variation grave interviewed gab rookie depos ampl peaceful diver victoria stating lung
criticized vaccine fran robin detected adjusted opposing conflicts argent matching trek dal src engagement executives
liberty talented consecut horrible surprisingly females oakland mechanical robust theoret retain deployed andy
subscribe michel partially comey maj blu documented gdp brutal theft tube query lincoln publishing wore ric notable
subsequently observe boe codes residential sophistic cens mortality yours occasions recalled vocal bathroom shops
collaboration obamacare tends torn economics shoulders expecting examination dra midfield layout floating tremendous
abund lightning similarly conservatives pray tempt emphasis metro fishing marry reck dispos suspic merch gib dvd yemen
environments reflects honey analyst gut households ster reforms favourite deadline nights invalid delhi wireless
hostile ally gig outlets dor abstract adviser bases courtesy crossing cleared refugee throws disagree reflected
singapore raven embrace chen appointment placing bicy whis investigated photographs evolved hub encouraging
prosecution pants fossil rocks greet filling len diabetes firearms accepting resort hunt sustained crossed breakfast
attributes vibr kal touched damages impressed anch adams victor mounted delicious elabor defic constitu indones
confirmation jet gtx spider processor pentagon robinson realistic appearing pipe fru awful evaluation intelligent
fundra tweets worn kidn rebels kam netherlands acquisition tradem adverse organisation harper scratch sensor adoption
honestly yard patent bass quietly breathing pose jess preview horn reass peer unto gray cleaning attracted horr
mississ worthy flowers reactions dece indicating preference mvp indians misc freely muscles lineup impacts controlling
ranking nich ave highway incons binding struggles pittsburgh comics relatives fright probe portug voc corps
possibilities qualify libraries migrants entries consecutive gard inequality cort traits pour missiles essence sends
wishes christopher jacob advocate districts bir naz reagan influenced challenged barg faculty acquire insect
instruments leaf tale thereby trap strongest flexible kills finishing reduces epid orientation trace laser oppose
editing momentum murdered probability reluct montreal adequate poland sheriff operators modes eve discipline oral
palestinians hence overl intimid ranging distant fib pel hug wrapped rpg chemicals frozen indirect uncomfortable
gallery consequence bitter countless alaska departure refund ian seeks mechanics jurisdiction alike resolved cache
distinction encount continuous modest criminals indication encountered ideology pdf jimmy hiring pig crystal penalties
capability productive balanced geforce afterwards playoffs gill backs absurd citing trillion obligation maxim alpha
nelson pursuant fract thor awkward wallet releasing edited accomplished edges planes feeding disclosure grain
reasonably drum partial graphic unprecedented advised assad hamp fixes caution strings panels leak pricing saints
observations suggestion ukrainian barrier painted compound bears luxury orbit marc exempt hans jerry bust wiki endless
vlad bah radeon commod revenues furniture casting diplomatic modify innovative abu bonds coaching modules patriots
enhanced proceedings teammates compromise flew unnecessary doctrine orlando playoff complain beaten golf placement
newsletter ipad acted juice decks deleted secrets asylum dys assuming mana subur difficulties collecting bankrupt
composed volt militants mormon particles bart admin squee creator grabbed nodd rated rotation grasp excessive whit
inventory ecosystem billions venture defender assumption bite earthqu gifts inevitable structural beneficial
compelling coat determining rhetoric boundaries whites harvest laptop enjoying trips addiction sak powered cous
russians retrie differ laur capitol conclusions transparent infer intrig insane pope reset aggreg carb decides
exceptions commissioner legendary tunnel insult troll shake detention chrome subt prospects prol performances href
achievement fut leban projected colleg awards blake raj pending instinct developments philippines altogether oldest
detection wayne circles donors dakota motivated purchases louisiana globe departments sustainable prevented incomp
dominated invested complexity incl ensuring realm jen athe speculation plaint plates isa devoted slaves pepper quotes
ceiling transformation fraction advantages toile stunning moist texts ugly bio trains temporarily overnight mamm
treasury venezuel mega tar expects acceptance radar junior frames observation sentences analysts vague clause
directors evaluate cabinet cler researcher poorly experiencing manhattan freed themes praise libya trusted cease dign
bombing migration sciences municipal glory revealing uncertainty battlefield cinem listing waited spotted lone transf
wash slavery exploring encl creek wooden arthur bureaucr blend supposedly winds gravity analyses dumb alternate
consumed effectiveness paths enables escaped smiled tendency pars roc fitness hier impose pension polar exercises
diamond harmful printing expertise ger tragedy divid reign unve amend prophet mutual replacing throat batteries toll
addressing medicaid pupp nar equity hispan exped demo marshall fiber divorce slower parker tru panic quarters rect
treating rats christianity sacred declare delivering larry meta roger header trapped knocked oxford survivors
demonstration dirt assists judicial secured hosting lifted wheels diagnosis stewart nationwide dear obligations grows
mandatory suspicious mortgage prosecutor editorial processed flexibility sug focuses startup breach bizarre vegetables
retreat hawaii productivity absent identifying regret promoted eru nig inbox horizont branches metaph mods spirits
earning riders sacrific occupation disg nit nodes pier hatred theater sophisticated defended besides thoroughly
medicare blamed crying singing cute donation eagles substantially grey keen conclude mississippi studios rangers rou
seal weaken commons cultures laughed slip treatments obesity laure elderly pays complained crop proc explosive arsenal
meals imagination annually boyfriend bump surge craig kirk scenarios competitors stanford organis separately habits
measurements accompany gly tang plugin convey curs approaching arrangement affecting permits useless destroying
fascinating electoral transparency volunteer statistical activated hampshire trash lawrence rings operational evans
witnessed launching assured binary betray exploration admission avoided simulator celebrated cluster nash spare
enterprise flights regards trucks contacts uncons immense embod patrol beside viable creep triggered comparable
gaining mls prosper polling shar firearm fence variations pledge cure spy violated rushed stroke pale collins
canadians tune laboratory nons disability singer traded warrior infring franklin strain swedish seventh benn syndrome
wondered purple journalism rebel invite cheer bedroom queens dwell playstation operates motivation predec anarch yam
grateful excitement treasure longest deserves reserves cops ottawa egyptian artif hypothesis purchasing lovely divide
strictly questioning taxpayers rolls ports magnetic inflamm brush bottles padd devastating compiled medication twelve
perry leaked unity infected traveled mcdonald interven taiwan bearing zones wounds discretion succeeded iconic
screening ministers separation bip beloved counting tablet offence ninja protective cass cuba chronicle fastest germ
boom stanley clever enters linear comparing purely safer potter cups gluc attributed dupl pap precious tig robots lobb
statute prevention maria thou influential forums starter citizenship accusations sensitivity amy summit pedest rubber
agricultural cancel inaug contam firmly kan tier invention translated pizza debug horses boring hood mccain bros skip
essay legends ammunition shooter unh supplied generic climbing flip jumping frustration terry neighborhoods median
brains shaped draws altered recipes skilled behaviors declaration reson bubble feminist kyle accounting tyr connecting
rehab meantime physician campbell brandon contributing nap interactive vag helmet shipped completing spreading scary
romantic stabil accurately acute hann symbols civilization considers venue oven peoples std slee slic corners baker
laughing todd hills nuts liver agrees fundament fisher auction threads lacking celebration silly tatt singh rage rhyth
phantom headlines responding vitamin boots viral stocks churches murphy denial toug makers ronald generous morris
transformed kickstarter irs wrap loving arrives heter rental belongs attorneys crops matched dispar buyers cambridge
ethics justified marginal respected nodded serge warner dash entert knees rug attitudes qualities notification
anticipated barry computing connecticut lesser peers technically submission manually respondents btc fare receipt
agriculture skull passive societies reminded interference scrutiny witch conducting exchanges mitchell inhabit twist
wherever jokes benjamin lions highlighted arkansas pile prelim felony practically bos actress bou visa embedded hybrid
earliest sooner steep disadvant exploit ultra necessity dated masses subscription anonym presumably philip comed
reflection extends forming unders grat concentrations insulin secular whilst winners deliberately sink mandate gram
vacation warnings commentary intu aest reasoning breakdown zombie thrust technological deciding trafficking endors
swift metabol enroll repeal modi underneath diagnosed shower jihad trauma consolid calories flynn fulfill chains
notably chuck hend deposit affair fda trop virtue satisfaction lun switzerland shook counties charlotte transcript
redd hey alternatives eleph prejud expressions shocking reds readily planets collapsed madrid irrit buzz accidentally
frustrated hungry huff labels barriers berkeley jets pairs lan humor magnitude aging mason friendship emerge
newspapers ambitious richards cookies sculpt pursuit scripts arrangements diameter loses liqu jake understands zen
approve wip intend stays kor investing believing taxpayer quebec lap swiss drain nex straw screaming counted damaging
ambassador prox arrests prescribed independently fierce brave suits baseline namely sud melbourne arriving quantum
funeral cob turb combo deployment invisible rendering unlocked vladimir pad kurdish sounded detained daughters
disturbing tast unfortunate attendance parks memorial alice shan shifted lighter cod pokemon prototype unre communist
gau tyler participated suprem vessels tribe assumptions pound crude swimming inclusion advances conservation overd
buffalo awa madison sidew catast krist activation unconscious satan susan arranged rumors keith avoiding guilt
olympics sail mes columbus harvey mentally impress ubuntu superman mps intentions likelihood toys watson urge
occurring beng stones twin politician abol refresh arbitrary troubles pilots distribute audit pause rivals fancy
crashed tract shed consume voltage condemned excluded establishing heritage spectacular unst snowden protections macro
functioning mush puzzle ethical governing ferguson restored stressed kas seiz permanently neat cord severely aven
interrog triple arise flower ate newer lair adjustment divers gamers historically analog longtime prescription maine
deity multipl reincarn recy quad glob conced capitalist blacks danny spo animated rendered streak clouds doug discour
psychology frost suspicion relate nvidia vulnerability isolation cooling barcelona cocaine mutation cryptoc kel git
sisters activate dread propri outdoor sheer gently vegan crus responsibilities prevents stiff athletic columns
companion packs knights fart streams shore appeals nag electro statue nort inspection compassion tales stein lion
withdrawal objectives bloody preliminary jacket dimensions wreck doubled glasses wang norway feared touching arguably
ncaa spat wwe cel attacker eliminated destruct lucas brady blues timeline delegates shapes pione colleges rows spite
assessed lease confidential manning sealed calculate teenager mock fest switched resume puerto lanes sel palace
variant nep wikipedia exceptional manages copper exports portfolio elevated resur monetary fifty malaysia confusing
rio praised volumes mature nonprofit passionate descend chrom mcm dancing eleg advocacy finn priorities thereof rogers
substitute jar jefferson lightly lisa shifts drones workplace resid preferences debates helicopter honour considerably
anne reun hallow condemn tender turner apt aur garbage karl oliver traditions advertisement sor archive villages
implementing dietary switching velocity cit financing lasted reminder precision designers fried tragic wield
initiatives joins arrow generating searches randomly batch posed pursuing testified senators johnny taliban gps
analyzed rubio ignoring refusing sweat dispro labeled pleasant triumph aboard incom crow folk chase brus teens terrain
abused supporter tampa newest admits ende failures infinite continent accommodate clay pup hammer alberta revised
minorities measurement disable fork rosen implies proteins aggression facilitate illegally academ puzz audiences noble
syntax beam ald origins garage verdict dwar sentiment wildlife burg recommendation convenience convinc warfare
constitute abort hem martial incoming tolerance flows souls foul genius limiting lore adventures varied invented dive
expose hacking educated depri incentive oversight tribes belgium licensing gem specialist corbyn summar overlook
inappropriate downloaded thumb reincarnated demonstrates bloomberg edt oscar brun glucose certified relie humanitarian
prayers nan renewable distinguish dense editors migr peters arctic cape locally lasting handy tensions formerly
ideological sensors dealers defines proceeds proxy bash sheets theatre chapters millenn dough imagined clinic holder
restart hamas orb disclose translate immigrant annoying treaty legion crowds lbs aggress seam intercept dimension
consistency rushing douglas trim shy mentions tak classroom fortune unle investor masters associations provincial
walter unlimited ebola revenge outright fitting formally problematic hazard encryption straightforward pse mak loyalty
lyrics welcomed cooked monop nurse misleading eternal shifting institutional incon donated exhibit tire muhammad
mobility varying vector scrap enabling npc socialist billy cargo farms midnight sheep sponsored charts adjacent tricks
manga exagger fcc fruits midst legislature neil tourists nevertheless mold drafted substances breed tags verb
manufactured polish determines utterly sect gates chap aluminum satisfy predomin elaborate measuring spencer prey
installing cab wrist kerry kle rachel cotton loads dod classical desires autism compact hurricane cycles drill
colleague maker mistaken whatsoever sells airl solved sectors horizontal equation trademark makeup assembled saves
halloween vermont farming asleep referen lev bullets stairs maintains acres coordinator joh counterparts indict chunk
cents accordingly germans eyeb ranges holland plasma swap athlete rams infections corrid vib patches traditionally
revelation sweep glance inex lynch leverage reid correlation repository oun reed tactical quinn raped algorithms
rodrig illum fame introducing delays raiders whistle novels deriv publications commerce aston roth mate parade maneu
cincinnati waist rew discont staring alias securities toilet jedi unlaw weiss prest memo tooth subjected lineback
retailers dangers voluntary interpreted careers threaten memor bradley shadows pulls stranger backwards bernard
theoretical ware flames seah defining ordering immun persistent hind photography subsidies routinely disgust
assignment fond intersection dignity cartoon scales surveys indonesia artwork unch cycling characterized affirm
innings aliens cloth digest predictions din aftermath miner clarity pronounced creators earthquake laying undermin
sequel reception sequences outfit delivers blown glim facial greenhouse tokens teenage lang celt sued patience lil
nest jennifer offseason riot defenders automated penis insist diagram sql garc recount appreciated doses costly grams
shi wrestling trophy nerve kaz pledged playback creativity attackers holders phd transfers colored hindu drown
listened appealing disclosed pleaded navigation photographer rider slice erect hed vikings appet authentic announcing
bod meter rogue workforce renewed organisations compounds envelop supportive brussels guild averaged lengthy forgot
erd dealer recession desperately hunger sticks mph intentionally demol debris leap containers commented woods organize
axis denmark pand outlined dare searched navigate hebrew relies catching imprisonment pockets closure recruiting
argentina apologize lacks tuned griffin infamous celebrity credibility economies headline cowboys indef lately
incentives resigned profiles schemes yahoo abst ank wished marco sphere bishop incorporated hated donate lined beans
stealing costume forty intact adapted travelling nicely dried scal broncos intimate chemistry optimal wii popul
analyze dot upgrades cares extending freeze inability organs pretend outlet mall expressing licenses mitt filters
milwaukee unfold nutrition founding undermine easiest czech mack sexuality nixon arn kin fortun surfaces carriers tib
interval frustrating boats abraham suited venezuela evolutionary negotiate confronted abyss barbara belonging villain
accountable portions kate magazines regulate overview scram loot fitz characteristic snake rico trait adaptation
airlines archae bikes literary influences plea pond evaluated obtaining demographic vigil spouse seahawks rises
michelle potent dex sparked laura bryant smiling nexus defendants catal dishes prolong calculations piv cancelled grin
territories neglig ammo misunder carson albums pistol interpre beers firefox spacecraft prevalence economists cant
pole willingness complement scattered inmates bleeding queue hij melee digit lifting packaging lebanon punished juan
mapping inevitably vanilla watches leagues initiated recalls ruin melt baking colomb radius fict ink coh wizard spends
neurons rall buses adjustments cried zion meditation dennis ours rankings advers surrender gob multiplayer heroin
optimistic indicator brig grocery applicant organizing encounters tod jewel christie heating lazy cousin regener
nearest achieving richmond anten narc hispanic prophe thailand injection inherit medi whoever hud por overhead violate
heated descriptions achievements eighth specialized delta newsletters confeder gmt abbott immunity implicit surviving
rust sketch bees merit mim paste koch ignorance basement foster detain neural proves invitation cattle bicycle
consultant apology tiger individually brazilian disturb entrepreneurs forests acids bald compiler donor tribal
applicants salaries misconduct eaten marcus favorable stub hob faithful electronics vacuum tenure sincere progression
denying distress mixing colonial privately unrest premises licence samuel convincing ace netanyahu handles gonz
hackers customs gran manuscript offenders holidays nightmare lever exhibition enthusiasm wheat alf correction evangel
soup implied sexy icons fathers carib regulated cohen bobby ner bent wallace murders commonwealth nasty administered
genuinely hydro fines gorge rope disappointing cage doubts vendors liberals contractor upside tricky regulators rebell
locals physicians lex behavioral brick conform reviewing insights biology committing atomic pere preserved prisoner
bankruptcy gren exploitation signatures finan musicians selecting examining artic pets impair tablets caut logs
mounting unaware dynamics palestine collections successor clone aiming possessed sticking shaking locate fifteen
harrison continuously valent bypass mast protects artistic sometime shoe shouted jin concentrated generator armen
clearing ladies dialog inputs poses slots leaks bosses newton austria mage teaches wears cyl curse psy gaps iceland
pinterest landlord definitions ker sufficiently pence surpass superhero priests definitive secretly jessica locker kay
disgu flavors kicks env teenagers halt gabriel fever satur affiliate edwards acl retained limitation refusal butler
accidents css imported divisions alb receptor carlos malicious stepping attraction pirate cer rud charter dining
insists configure kon marketplace refres pod behave endorsed homeland rides flooding risen continually unanim pas
guided chile succ committees luther bak bennett pul contrace coastal stalin sponsor morph runner unbel mud dubbed
relied celebrating lobbying incomplete restriction incap expectation apollo intens sync manipulation spear breasts
volcan formats bast parliamentary servants trudeau grim arabic scp prospective bored accessed taxi pete tribute
empower glenn daw guides dioxide gore sierra valued pointer risky absorb refuses bonuses hilar collector workout
philosophical sandy liable overturn tribune factories catches prone matrix login inacc exert needle qur notified
reminds publishers flies emily flowing hardest modification crashes urging falcon inhabitants terrifying utilize
banner cigarettes senses holmes practition phillips compile medications ana fundamentally weaker garlic outbreak
economist obstacles orthodox placebo angels discharge destructive dairy collision tigers dont hydrogen variants browns
indigenous trades remainder swept redist unint vicious reversed sox shootings filming touchdowns grandfather affection
overly sporting mercy brooks performs tightly demons killings faction nova undoubtedly underway liv briefing mik
prediction portable gand presenting justification contractors chronicles proving wives molecules fairy consisting
nucle gotta mobil verbal monument tile compatibility sadd instructed mueller lethal hormone orche skelet entertaining
minimize undergo constraints cigarette islamist travels panthers lawsuits cryst lowered aerial combinations haun cha
vine quantities linking soy angela recipient socket solidarity varies pakistani une horizon provinces frankly enacted
endorsement overtime dnc beats jamie accounted packers lesbian amendments hopeful finland spotlight configured
troubled gaze calgary reliability insurg pixels handgun paras categor rex kinda conjunction bryan dominate nail oath
erupt abd nam buyer dissent illusion boeing inadequ rebuild destiny bangl segments systematic portal dragonbound
dragged thee barrels comparisons hex anthrop pictured tires npr classification rejection ranged safegu probable qaeda
chick imports blew anytime wholes calculation ori upgraded appar mol jong dice relying profitable slaughter feather
deterior pci stamp flaws shade passport conting observers neglect brotherhood skeptical emotionally mul kicking carm
athen ladder unacceptable crowded cox morality fuels cables mankind caribbean anchor byte crafted historian towers
helm credentials singular jesse tackles contempt afore nil urgent von offline breathe jumps irrelevant gloves talents
palm canon verizon coupled fundraising dlc mathematical cardinals sponsors bulls propose memorable embraced declining
spam pitcher caring airline certification empir sensation dism bolt evolve consultation touches nathan faint herm
sacrament anxious socially utc solving reload pork discourse tournaments kur costa violating interfere recreational
speeches needing remembers credited cuban preceding nonsense smartphones consulting suscept feng wholly suppress
concealed happily accepts rivers nhs mcconnell pussy attain deposits notorious shaw epidemic smallest accessories
surplus mech ambig chim practicing domains silicon kilometers smash warranty nost dublin tastes bout switches bapt
sourced attachment fitted unlawful authentication stole accountability albeit submar integer liu blessed legitim
merkel disposal gauge induced questionable herald clarify tracked autonomous tenant qatar resistant wells miners
misses graduated synchron efficiently transmitted globally montana piss shelf bjp testament julian spont shutdown
inconsistent subscribers skeleton nebraska inspire angles springs benchmark vaccines shine kath gesture rip oppression
conscience lum incidence mineral spurs opio wasted curric marker mcl extensions offerings defenses vendor contradict
colin peripher sins shah administrator pornography tuition catalog suite hike reproductive drought noah dude relaxed
partition participant telesc feas sweeping lenses matchup credible grandmother thermal subscribing identities
reluctant assisted pharmaceutical sonic fury mong phosph treats steadily hello relates clue revision eld mines blanket
eagle capac ling parenthood carn rifles guiactive tourist unveiled predecessor offshore optical pearl stared farther
designing nancy mascul casualties sullivan aster hotels considerations couch manipulate synthetic assaulted offenses
drake impe blair grief opted resignation verse tomb upt aired mlb assumes inferior bundle dns multip illustrated
tactic dressing duo relent scarce candy affiliated sprint garcia junk portrait disputes reyn hipp floors worries
settlements mosque finals crushed mans sovereignty seller apost amateur dorm consuming armour roose intensive
eliminating sunni aleppo advise halo descent simpler booth fist shotgun robbery obscure embassy militant incarcer
generates launches administrators shaft circular freshman wes joel duncan bore broadly simulation disappointment
upward boundary darker dominance oracle lords scholarship vincent rah encourages quo premise holocaust rhythm metric
transported nod ancestors freder qualifying karen mighty explanations fixing declaring anonymity juven nord doom
incomes pecul lightweight accent increment chan complaining baghd midfielder overhaul hollow titans disproportion
demonstrations crimson enrolled brett aide heels broadband marking chiefs ingredient dug farmer goldman stain faq
exploded mccarthy greens motorcycle particle cholesterol stair oxid desirable theor promotional shortage recruited
infants testosterone deduct distinctive firmware explored factions vide tattoo financially fatigue proceeding miser
chairs dent disreg abnormal hbo concess servant aspir precip recordings proceeded colony stripped potatoes finest crap
zach goth billionaire sanction logged cricket armies uncovered rebounds nationally inserted governance privileges
favorites lover gorgeous slipped veto slim denies maur distances wanna lemon literal distinguished answering religions
compos kos youngest altar digging pressures assassination birmingham sovereign depicted dispens ambul tibet hierarchy
preseason peterson colours worrying backers palmer contributor hearings urine zimmer usc strengths logging thai walt
crews sharply redirect teasp intro malware breeding molecular ain linebacker emma planted symbolic filmed diets
concludes certainty strangers copied metres deliberate washed lance improper genesis kush realise embarrassing
verified outline zombies modifications moses naval victories nonetheless injust insufficient negotiating guarantees
gambling congr presidents poured tory organizers adul ensures massacre grades mma vatican owe backgrounds exhausted
clan compromised elf isaac interrupted twisted dragons kremlin fertil orc unwilling priorit graduates subjective
issuing viewer woke depressed bracket gor striker portugal neo fleeing stretched revelations alignment jared blogs
clash runtime unwanted scam rack enlight ferr convictions piano circulation backlash wade receivers networking
explorer lecture uploaded nazis portrayed buddha oversee stealth kum appreciation basics clips nursing proposition
realised nyc allocated smugg fluct kits uncommon resting pursued assertion mosul shareholders trails satisfying
confrontation ctrl delicate jaw dull beth prisons ego elsa sampling absorbed bucket bacter premiere currencies
accompanying nashville fatty brend locks centered throne bluetooth naming corrected promptly genome cope rounded kend
tourism stark blowing unhappy litigation integral reiter motors wonders roosevelt yields constitutes interim
breakthrough cher prosec sperm inserting scra brewing runners plun dian dysfunction exclusion disgr incorporate reconc
nominated archer writings shallow hast bmw thigh lamb favored cooler glimpse cheek jealous harness disabilities
outlook notify indianapolis abrupt encrypted forfe rabb foundations compliment adolesc monitors sacramento timely
contempl positioned posters investigative integrate rodriguez slides feminism datas bend nigeria airplane laden
publicity commitments aggregate displaying respects sha restoration illustrate pickup fen phenomena companions spill
bridges insects scare zhang severity indul norms pulse horrific json olive discusses winn hait rooted bronze lol
commodity libertarian forbidden lag mathematics wires critically carbohyd chancellor eddie banning fri complications
bangladesh bandwidth halfway spinning neighbourhood entrepreneur peculiar imagery commem inclined cliff mediterranean
poetry prosperity pills finale lod backward thri soap foolish righteous coff abuses abusive thereafter prohibition dip
ripped inherited bats flawed fog imaging digits hungary arrog teachings protocols curt exemption mull improves gamer
margaret intends depict parked marines judged weights apartments reinforce offender sore php authorization delaware
notifications sunlight exclude mesh sudan belonged subway noon lakers coding disl confirms recruitment homicide
jeffrey objection leo glow clarke norman verification packet plag shouting ninth energ validity ups neighboring nec
hab spine eventual probation romance partisan foreigners testify powell addict shells sigh yale patron bannon tropical
vii iso humble updating calcium competent steering accommodation hughes aesthetic twilight precedent typing aub ufo
lith arom securing confined swords markers metabolic incumb saga priced clearance drilling notices bourgeois vest
cookie guardians plausible odin conception yuk baghdad ibm internationally wikileaks cyn chooses combining radi
mohammed chess timer tin ordinance accusing noticeable centres lid mills zoom compression surg kee chad socialism
travis mhz occurrence fictional crush retrieve stimulus psychiat homosexuality elementary cellular intriguing foam
assure congrat businessman lied omega connectivity avengers toggle ankle nationalist mons aggressively hedge pipes
blunt remotely refriger tiles rescued comprised manif prolifer aligned triv coordination termination additions trio
projections positively inclusive membr practiced starters intermediate interventions premature psychiatric indie
collar rainbow disruption misdem wipe tommy belly breitbart messaging cav intuitive moss discontin unrelated
statistically sized caf rodgers cared climbed consisted medieval hacked dire hermione tended legislators redes magnet
perceive zip indictment critique advent vowed ski abortions stunned advancing lacked schizophren elegant conferences
canceled hudson frequencies meteor malcolm hobby europeans sway tide intervals ether habitat stevens triggers chasing
charm blessing textures liquor resil lily abundance predictable bullshit emphasized crust primitive enjoyable teammate
tol kane summoned honda realizing quicker concentrate erdogan responds eligibility pushes idaho aggrav ruins bans anat
grind utilities yankees databases displaced dependencies stimulation ravens associates therape deer repairs receptors
remed marriages ballots hilarious inherently ignorant bounce easter deceased musk merge projection leonard coconut
traject imply curiosity heavier deserved phrases yeast reboot metadata repay suburban atop allocation moisture pine
aides underest berry ceremon pirates tense lovers craw efficacy toyota intest maneuver perfection seth clues levi
vapor fortunate threatens vet dependency blizzard chlor minus cryptocurrency metabolism pestic temp detective
recovering cortex prejudice storms machinery compelled despair vegetable beds colorful spike margins sympathy workshop
cbc burns debts theresa reflecting airst rim weaknesses weighed laughter router hasht hints finishes vintage conqu
wildly lingu protagonist renown motive antar mann rockets troubling organisms hass swall wax acceleration paired
ethereum interfaces resent artifacts competitor nicholas economically organised enforced varieties abdom bailey salv
altitude gutenberg professors twins traps weed yoga recipients westminster pools walmart selfish heights raids
satellites lasts dame unpredict artillery cruise gel blows proximity ndp enjoys repeating uint processors gibson hurts
aids advisers methodology dale deton connects contributors brass broker lengths vic averaging appropriately sandwich
cdc coordinate navig goodness brake extremist mend refined lamp minneapolis commissioned colts bren bothered likewise
schw mitch registry ruined maximize inconven marie chill paradise starring latino suppliers brock serum encomp
ambition arrows antenna bark bool railway tougher cad washing memphis famously fortunately mindset sneak simpson
livest landmark cement thrilled viruses theaters geneva unbeliev sentencing pins siblings northwest prolonged sakura
bour inadequate kash username battling curriculum soda cannon sensible wicked pengu dictators similarities hover lur
hype lem shoots closes ridge replies broadway intoler zeus proprietary requesting controllers expans oils chand
printer topped decreases seb specifications kurt freel dilig decentral plugins gregory fucked cleans eug boil nurses
exceeded extremists traces comr sach masks regression advisor siege reductions statutory removes puck bee salad
promotions joshua expenditure delighted carpet spart jungle bullying nobel glen referenced introduces chopped
neutrality investigator shelves unconstitutional reproduction merchant metrics explosives sonia bodily thickness
predominantly monitored martinez visibility queries genocide embry corridor cleaned enrollment impacted disastrous yun
claire indirectly carr amp prohibit educate conn stagger obese bree blades lawful appetite tennis offspring structured
aforementioned scaling curb stephan genetically umb cohort merchandise imposing offences miracle snapped foes
extensively raf cater recommends rigid tian certificates buddhist surveyed downward prints sans colonies danish spoil
advisory specification shirts trivial mentioning supplements supervision wit cooldown plaintiff sri mint afterward
stretching inflammation tehran lining freezing inspiring sue porter derek luis exterior ashley nutrients thrones
finances specially pts excerpt recognised vom curry buddh notebook durable gad forgive personalities elevator
warehouse illustration atmospheric arche rewarded internally rbi elephant bipartisan slowed override census cripp
originated overwhelmed foremost reps lending sworn shuttle ralph hometown persuade alexand combines vivid encoding
salvation biden budgets texans honored blink unemployed clashes directing punct falcons shark damascus jeans embark
seize upwards exotic suburbs wend suffers herb fragile flooded owed whisk sudo promotes sodium correspondent
identifies coincidence militia infiltr pitching wizards venus casey sadly admire embarrassed tubes beautifully
queensland decisive jagu clerk caffe wiped reim imprisoned develops modeling shields lawn cardiovascular demonstrating
parse israelis euros glorious conditioning helpless microsc harbor stakes unequ floyd damp apparatus counters induce
ahmed slam persist imminent shred phases edmonton armstrong kitty arose xen superf admir endure keyword yarn pathway
hopkins censorship instructor toe balloon swear castro gloss kavanaugh remarkably southeast validation pierre cautious
fetch remedy scent beard rut patents unjust potato forthcoming chef rift pads onset squeeze prefix unic epit extracted
strains tops poem randy maple ssd uncon slept underwater historians synthesis frog vibrant subord cooperate greeted
jazz intox supervisor fusion mercedes tours fifa culp pleas illustrates colombia highlighting exposing dru irony
carroll ellis rapt adapter unm corpse celebrities apocalypse wag hormones vaults feeds defeating emphasize steelers
collectively mentality downloads surroundings barnes flagship indicators grapp elemental athena sights capita voiced
gaz expired unstable quests handler versatile conceal obsessed cracked dylan catholics hag slammed glowing tissues chi
bacon irregular intentional compensate conventions ecc winston assassin belgian dependence niche disadvantage gasoline
arnold feud minors trunk capturing exempl clinics substit payload lav troy fragments passwords gospel gin tenants
darwin blat empathy camb madd boo rede smoothly adrian vampire elimination crypto sorce respir reminis utilized
hunters swan visitor thanksgiving hips knocking til kenya casino motives regain weekends stabbed exploited
preparations endeav evan informational louisville plots hurting montgomery lanc alz retailer arising rebellion blonde
instrumental retention therapeutic seas infantry clint prompting bitch stems kra thesis bog cubs evolving recognizes
graduation fertility milan boxing gluten emir idol conceived lieutenant unchanged crimea depths empirical transm
unsafe mechanic smoked slowing cheating metropolitan discovering pencil pyongyang closet myst minerals musician maz
permissions bing griev asserted colonel affidav seated paintings pix earl inning travelled simplicity overlooked
monkey overwhelmingly flint jama turnout dolphins vpn onion crafting mercury arrange alerts gases richardson lowering
acclaim startups merits awake parental exceeds idle ebay kot traders connector overlap github cleaner baptist lungs
cite pitched trophies attendees spatial prizes showcase ucla soundtrack caval limbs lonely cores booked administer
equals observing baron adobe linda merchants divor metals sums envision granting skyrim socio selective sirius ivan
furious responsive charitable leaning pew violates poet resolutions portuguese nickname deaf recognise entirety
seasonal telegraph microphone grains governed postp undocumented comcast assaults jenkins assessments downs superb dow
taxation smiles undertaken exh enthusiastic twent governmental autonomy prevalent nicotine awaiting deputies shanghai
diesel duck pcs inaccurate showc nad plaintiffs assange privat premiums elites ranger hoff athens definite sighed
evenly amber mailing crashing confederate juvenile reactor deluxe sanchez mead kidney policing tolerate biased
privileged beasts glas comeback extinction transmit doubles disputed injustice julie rarity counseling objections gast
plac unused jas temporal therm systemic shir nept scanning understandable canvas zoo sig weighing astonishing reynolds
opener trainer surgical adjusting frown suspend obstacle liberties uranium arous henderson theirs downloading discern
fla hath unpleasant screenshot allied persian monopoly atom redskins cancell cinema alfred isi signaling laughs
forwards reckless listeners vastly htc rude arises realities rode strive anecd shorts hypothes coordinated gandhi fps
susceptible shrink ion kai cough lend positioning lottery canyon fade kenny boasts emergence akin bert stip exchanged
reservoir standpoint initiate decay brewery terribly mortal revis confess msnbc submissions ruth azure laund renowned
ngo terrified warns pert unsure styl panc dictionary foe norwegian jailed maternal lucy unsigned zelda insider naruto
pastor informal bever yelling drastically eject neut thrive possesses shakespeare franco incarn founders brightness
whale echoed eleven aurora logan paradox hurd offended evaluating matthews payroll extraction supernatural ideals
humili dani nak liberation abe stuffed mosqu campaigning occupy physic puls archives venues turbo lust appealed
timothy omn obsession savage sliding disappro voluntarily julia bounds crore columnist seekers nostalg newcom detrim
autop academics shen idiot teaspoon populated pigs oculus sympathetic marathon seizure dop subsidiary stef judiciary
mirrors ket neurolog tumor lloyd clearer stereotypes negotiated flown seoul disappearance vince grabs pedestrian
infinity elliott mentor morally obey antibiotics freeman misdemeanor animations intercourse newcastle hog territorial
munich commanded pitches croat ratios mits accumulated gentleman aka fuk intervene alzheimer succession separat
correspondence shiny sulf miserable dedication specialists defects xia jeopard ore ambitions bmi arabs preservation
ashamed resemble enrich playable harmony weinstein poisoning wordpress valve romans tortured balancing acquiring monte
aura atlas intrins benghazi camping tapped rhod caffeine apples welcoming applaud austerity sucks tabs paypal backpack
gifted scout chin omitted negatively accessing ambulance headphones snyder borrowed nem aviation stall uniforms
simmons rallies stuart gangs vault designation jos constituents heck cows commanders differential catherine brace
perspectives mcn intric peas tossed lopez unfamiliar relieved airports freak owen firefighters authoritarian browsers
unb poke zot covert contributes contention consoles chromos visually eisen jewelry delegation accelerate riley slope
indoor hugely tunnels fined directive forehead skate recognizing overweight sounding locking excav elbow handsome
adequately strips crackdown kun passages thoughtful prostitution ballistic coleman admitting bitcoins suz fairness
supplier catastrophic helen endangered cheat unified suppression analyzing squat figuring coordinates chunks subp
forbes jupiter erik legitimacy dental deficits contamination confisc clare ruler feminists rabbit glue volatile
shining foll impaired supers clutch prolet yelled kiev ern situated annex automation jill remastered linem wilderness
guinea mainland secrecy punk handing sebast journals congest schizophrenia misogyn reacted plural plum bargain
grounded disse laz atroc minions myanmar hod expedition explode extr adhd hardcore dile vaccination mao contests fren
disconnect persecution healthier trinity specialty gru cooperative hulk celebrations sou klein unreal partnerships
adopting splash hezbollah envelope wherein telev myths rigorous communicating observer rehe apologized expenditures
hesitate lenin unpredictable renewal postseason exacerb betting elevation solomon redund mumbai reproduce sgt popped
incompet mystic dana masturb geometry trajectory distracted foo welsh rugby respiratory triangle undergraduate rightly
referee lucrative unauthorized resembles gnu derby pathways endurance stint dots nationals whip learns detailing
broadcasting baked sah hussein geographic judging stern storyline burnt pave campuses mutations captures compares
badge erad strap proudly withdrawn voy pierce annotation happier staffers activism perf alright commence opioid amanda
kaw indo moto legalization tasked tsp refreshing perez infringement rotate storing warrants judgement brist outrageous
valentine relevance terminated dessert fulfilled prosecuted migrant cultivation vern metaphor recruits enthusiasts
frightening owning dislike knives loudly apis lac uss warmth topp gunman saturn waking comedian believers paperwork
lament pouring cruelty tread modifier imperfect clusters cherry inauguration sau embodiment overr explosions princeton
andrea incorrectly earnest pilgr sleeve hears browsing diving bargaining arcade delegate jacksonville stagn sherman
suburb converting arist chambers amino gan madness ultr wolves cracks accidental initialized unnamed noun hostage
ethiop unrel atoms purported gallons monica sorted traced undergoing sacks proportions halluc warmer grabbing
realization burke enchant abundant civic vow reper penetration axe shattered vinyl obliged plaza frontier davidjl hav
jays hurry hopeless safari wary notor occupations possessions inviting predators accelerated cube transplant
screenshots gund travelers sensory fiat charming enjoyment compilation schne copying flore disciples exceeding smashed
conceptual romania brent grap nails procure confirming cec eden engineered hooked disgusting notre kidnapped hacker
jade creepy drawings cyclists goblin optimized staged mcd incapable kob rewarding contracted sticky tomat nitrogen
duplicate intra dock outreach mammals snaps dos winnipeg incurred nsw runway hawks survivor mushrooms crisp
developmental paradigm chaotic tsu bacterial commits cosmic vain carved thief gul cites edinburgh diminished
acknowledges microw hera seniors whereby unavailable nate slated rebecca grammar headset cursor excluding feasible
labs ferrari polite staggering galactic superst paran specifics panama heroic incumbent crunch scoop blogger sellers
medicines outward inquiries psychologist sask contaminated branded abdul paragraphs mins correlated impart milestone
undercover marched chargers feminine sham prestigious sung outdated perceptions dodgers deficiency joker retrospect
diagnostic harmless aval transc robertson hostility discomfort lcd imperative statewide symm loops autumn shaping quot
crossref dell vietnamese ost valkyrie rebound buc shelters insisting kenneth tcp penal replay dialect spiral
quarterbacks hull sterling spying terminate protesting uncover boycott realizes pretending vas framed descended
rehabilitation borrowing buch blur translates erupted successes plague gems stretches storytelling traction
ineffective luna tapes analytics programmes behold fir sack housed unusually executing moroc editions smarter outlaw
vanished silva philosopher evacuated visas malt niger cairo xml reinforced screws oceans brakes terrific tones curves
inflammatory batting unpop riots orgasm sas constructor antagon theat deeds mccl grassroots surfaced shades neighbours
advertis merged anticipate slogan disrespect subpoen waiver vulnerabilities huffington ellen fills nike cumulative
friction scans vienna performers bidding leaned prix twitch gir callback accustomed freedoms lump worm platinum
newborn fantas sympath ubiqu outputs allev prag favors burial nurt unlocks conquer electorate kurds samurai fallout
kindness boulevard helicopters criticised polished remix recons doi barred slap empt hats cans somalia surgeon
randomized proclaim toes ample preserving disbel silk enterprises affidavit advertised hashtag forensic vacant duel
hallway nra kirby skirt analogy tomatoes meyer appointments masc alley charities undo destinations destined implements
harold optimization kilometres cmd impairment unsuccessful swiftly glasgow nutritional bloc nfc wholesale neglected
launcher announcements rotating rests templates replaces gilbert illnesses schedules heterosexual herein coerc
decreasing deportation weighs bengals joints simplest reservation sanctuary vegetarian anticipation enduring departed
sidewalk prohibits compute bomber distraction endured practitioners disturbed drank surprises subparagraph peninsula
pav gratitude caesar skies champ agreeing messy devote walsh dumped accumulation smokers inspector vita researching
celtics cloak terra multitude reliance artifact alarming reflex excel weakened costumes uniquely sorrow mansion grove
sniper undis branding ahmad lakes corey inheritance packing regulator contested melissa duc unpopular stacked yearly
stare assessing beverages competitions strengthening lud melted bounty declares customize composite contender insign
disasters judgments variance melting bil syrup innocence continuity unsupported fragment pep ars crosses mitigate
raymond tomato stumbled differs raspberry ignores tant relay bisexual confession dement heather hyster drift wald
luckily expire unpaid trent unarmed illicit tottenham sting saddam truths sober usable stacks sylv northeast
domination mour programmer backyard jeb creed ish detectives messenger looph gateway doomed slices emailed perl renov
southwest tpp optimism exile zimmerman railroad replicate comfortably rav telescope honesty richest outdoors halls
contend submitting naive poised socks discoveries puzzles ceased boiling discrep deduction amsterdam shane posing aclu
theology hank allegation indefinitely commodities manit tenth knicks invoked caucus jab ounces buddy hil iteration
gonzalez livestock wasting wishing tumblr tapping nationalism byr squares append stubborn cind tearing rey dayton
morrison accuse torrent declines negotiation bashar fang roller inexpensive wors vul unbelievable nause entr hassan
paused mig circulating pam crawford wandering sophomore queer padding folders meaningless candidacy whistlebl cigar
hid dubai posture hiking atk starbucks eugene wyoming rocky salmon bilateral celebrates releg pseudo rhode attribut
tuning cocktail spoon brutality unite microbi reich amazed falsely highlander crist victorian distributions einstein
epidem heap ranch anthem reapp auburn concurrent homemade chassis merger laps debated silently restraint formidable
filip sacrifices dwarf tangible minecraft representations thirst gestures packets berg fraudulent criticize blaming
slash eston proposing whales therapist subset leisure cve culmin admiral memoir folded sexist readings embarrassment
continuation evacuation kashmir disposition bolts insurers retaliation misery unreasonable genital onions patt
conceded forc hernandez geoff cries homeowners stitch statistic headers hates heel annot lebron footprint seizures
katie reservations saturated biblical trolls drums hak cush disciplinary schmidt sixty kushner pund conve
qualifications verses narciss koh wow charlottesville interrogation wool alleges jackie worthwhile crystals juda
comprehend flush absorption frightened buys bucks appell championships listener decorated sunk vip gur sara seating
employs gigantic towel latency kne upheld playground mant stereo exceptionally rays recurring upright abduct goodbye
alphabet courtroom diplomats barbar aqua maturity instability apache fasting acquaint kem forge armored philosophers
myriad comrades remembering corresponds programmers lynn olig coherent jugg semester emirates wis dodge faded statutes
headache wifi circuits cylinder conflicting slightest forged kub blo rulers huh submarine allowance kasich tas
australians crushing advocating sexism fueled reminiscent obsess uphold beverage oscill poles gradual exting liking
omar consequently synthes pains interacting rumor scientology zig spelling extingu remarked methane imagin alm rss
wrongdoing bigot demonstrators calvin villa membrane benefic magnificent boris detainees herman whispered awe
physiological limb manipulated bubbles pseud hydra bristol stellar kell interestingly dragging ecological gent
benefited haiti polyg prow reconstruction wast psychic greeks solicit sys influx proliferation taxable disregard
escaping ginger withstand devastated dew injected turnover irrational reef bankers criticisms tories nood distortion
tasty uid divorced hayes traumatic sabot renamed seaf seldom webb boolean refrain diy shutting utilizing attracting
dol hers discarded mug cursed curtis sachs vista subreddit oval installment glac lgbtq acet successive nicole
circumstance guessed perpetrators handc viii kidnapping eli needles advertisements vou exhibited fortress cancers prud
atheist balances shawn landsc rgb petty excellence translations parcel chev ambient villains taller leaking infectious
bureaucracy sai skype hypocr pitchers guessing villagers tunis haskell specs invari glut impulse honors jurisdictions
singles cues underwent exaggerated dubious flashing istanbul insp franken sadness ironic fry protestant unaff viv
productions hogan perimeter spontaneous downside descendants orn radically bach liabilities meme fingerprint undertake
sims hypothetical charism admissions exercising vocals litter afl variability eats dps elephants strat settlers
inadvert imf nerves mitochond compressed trevor tweak pinch cancellation focal demise cracking collaborative explores
herbs configurations sanct degener deepest screamed xin primaries filtering assemble myers punched innovations func
fracking settling adolescents rebuilding transforming parole booking emerges chu dungeons trailing hugh versa greed
gardens contingent leafs diplomacy upgrading elic relentless covenant punches hdmi foil implementations pom await
umbrella foresee circumcision peripheral withdrew anders radioactive boarding overthrow motions thankful bris
predicting killers incub proclaimed yug packaged heightened stamps persuaded ensl cardinal solitary possessing cork
evid tay extremism lunar clown festivals pvp lar someday touring beaches purity emission chord scripture annoyed sag
skeletons pupils urgency councill lifes confessed harmon staple snp swinging restoring haul futures strategist lateral
bard rhodes bened coil sucked rapper tendencies lauren browse overc beet gle mum typed discounts austrian dismissal
averages allegiance commentators midwest pharmac stainless countryside pinned crises standardized docker patrons spice
mourn laundry equip thc sherlock issu kre americas aaa systematically contra sally rationale carriage peaks
contradiction props namespace cove presumed diana hamm stunt observatory smells cockpit duterte oppressed peru
monsanto commanding fridge rin inh clicks majesty ced ecuador kuro rituals captive ounce disagreement slog exercised
solic rainfall devotion robotic assignments vocabulary suppressed johns warp statues advocated peril hatch lifelong
cheeks numbered jak heath kissing waving violently skepticism annie genetics onboard friedman bri mythology eclipse
skins glyph regimes photographed unexpectedly impressions supremacy sang aggravated abruptly excuses costing rna
ghosts reimburse kol recycling lectures maid oriented respectful unloaded alternatively hugo decree buddhism congo
joyce acknowledging hiro maced hoax pradesh aunt distributing tucker ssl luo yas cambod ipv extrad penny stationed
undertaking chickens stimuli prepares vicinity workshops accusation histories churchill neon baff symptom manuel
banana koreans praying embracing daylight brigade hannah clergy alcoholic proposes calculating stimulate splitting
indy pik domest forgiveness periodically britt arbitration schneider maya snakes blasted mysteries revive opera orphan
specifies mets fireworks prosecute tillerson debian lor charleston acoustic amuse tac cardiac fuzz bites hazardous
brighter stephanie christine bolster antit visions inline irving inconsist kumar lig schumer voldemort frederick
alleging forecasts spiders ops facto bombers homework corro brendan stakeholders millennium transferring sdk
interpretations upstairs vagina ingest orion joey sandwic immortal flipped converts installations bulgar lure narrowly
grenade ging underwear chased parenting hamb blaz anarchist obj nokia fulfilling puppy entit sebastian shooters richer
tempted tore devils assurance darren whichever universally workload deprived casts affiliation ach lact thu notions
faa transcend spinal defaults prefers spicer pity compartment monroe corrections dopamine roomm speculate restrictive
rampant lent vandal boehner narratives authenticity thanked betrayed dexter keywords ethnicity tah widget pasta
billing trilogy sniff nephew princip marxist dissolved contexts totals organizer uprising goalkeeper steak buzzfeed
solemn scand popping adhere wolver unin recol mimic predicts keeper deception learnt diary conditional relic invoke
pont cellphone speeding tackling nude manafort majors logistics weighted sickness dividends ich enz fernand meanings
backdrop debuted isle regulating pops commenting rivalry bean judy rented forefront baldwin yielded marching reside
andrews torque exams ransom sunset hein aboriginal organism cla chorus denounced biography turnbull ferry wagner
supermarket sith nominees dictatorship announces neptune monarch invaded hok kidding tray photographers arcane
discharged evangelical interchange filmmaker salvador wrath projectile employing rath indications args ghz tilt
modular assisting redeem worsh decentralized arrays accomplishments mutually obstruct misrepresent knowingly schultz
obsolete bait enlarg reconsider sergeant diane fost stirring spacex medd triggering screams causal awaken dispatched
organizational dilemma hooks validate potion claw burgl quir brennan durability bombings culprit enforcing reprint
sinister burger vinegar prevailing conway collects quantitative horrors slov lays nightclub davies bride scarlet
revival softly electrom planting swallow laptops peanut lobbyists joan resisted outwe retaining poorer syrians hammond
weld thieves gust broadcaster airstrikes pedal collectors vander mesa dictator dir ssh drunken cornerback skipped audi
haunted paladin stigma monkeys hawk avatar prostate unden warhammer sentinel segregation drills spur cafe imaginary
guiding swings nud begging strongh rejecting pedestrians concessions beams fibers instincts coating corpses communal
energetic nowadays suv dwelling tally coward generals horns circulated robbed harassed inhibit composer spotify
spreads suicidal noises stur kag theoretically similarity sliced imped menus abdullah undead fonts sustainability
flick razor wording populist criticizing muse cardboard kindly fringe governors timeout redemption alger waved
astronauts swamp finnish candle tonnes spun fearful caus gol inaugural isil watchdog balcon hoo gallon doubling
implication doctr recap societal commercially spicy superiority tracker coy patriot consulted listings slew hottest
diaz massage paraly pony cartridge snack lamar leslie mater snipp jointly brisbane ipod pumping goat sharon coron
anomal sculpture scheduling daddy eyebrows curved sentiments drafting nominal constructive corrupted cros chester
almond feast warcraft checkpoint transcription tweaks relieve performer turmoil fluor decom barrett tasting ptsd
judaism cors ming distorted agon reliably glor adren microwave alban rochester simplified inflicted takeover
yourselves muscular ingen cruc crate unidentified acclaimed frances nepal gerald kuwait slain heb goku cody dismant
dataset hond patterson palette lodge planetary petersburg hailed doj enumer exploits drastic architectural wrapping
widow slayer temples lucifer flickr scouting louder beforehand wol politico builder derive poker ambiguous lifts cyt
ribs proportional pertaining kindle negro reiterated cornell owing essays burdens illustrations linkedin jung redesign
reversal adelaide sinking gum grimm footsteps cbd prose overturned contentious pointless deposited preceded golem nim
flatt councils stressful resh wheelchair optimize peek oneself transitions laundering workouts spikes dinosaurs
discriminatory vein burton cubic unofficial incarceration syll everton serbia mickey antiqu factual nare highways glam
dividing squadron martha births wong als derivative wwii therein separating ratt municipality monk scrub operatives
constituted protested typh floods cosmetic rooft caucas antidepress incompatible generators hungarian metallic
expelled residency dresses clement geek cemetery crawl tyson pardon strengthened fors mond visuals beatles poorest
aspirations ceremonies intimidation kap trademarks sew tet sob pairing overdose revolt fah verge podesta invasive
profoundly lest shrinking errone chees ivy hinted contacting labeling lite expires destabil feathers steer programmed
vader miche sleeves bully compress awhile calib sponsorship identifier yog shia cleanup vibe outlines deported centr
boulder buffy injunction harley dumbledore clara sacrificed freelance evidently retains finite repaired periodic
asteroid expressly astros scaled geographical rapids elastic mohamed discovers telecommunications scanner enlarge
sharks psychedel rouge snapshot pesticides lsd degradation disguise biom equations hazards virtues elders enhancing
combust concussion contraception kang expresses aux exhibits wheeler expands reconciliation purse discourage spectacle
wraps impending anglo eur screwed encouragement confuse discard bishops garrett masculine aus fatally surrog bios
watts resurrection nutrient depicting sprink muff specimens dissatisf tailored holdings lotus lantern pensions joked
hardy rails emit slate smug spit jacobs restruct regeneration energies connor resurrect presently bruins mang boosting
nypd megan pics rash ducks embro craz aca zucker knox arduino stove heavens herd fundraiser proponents jelly monks
advancement wer fetal outfits staircase customized mapped torres methyl approximate hansen crossover standalone
invites graveyard escort predecessors enzyme fec durant outspoken disgrace cheng rena outraged newman aber bers
recreation pedoph presentations xxx rubbing humidity respectable thriving dracon sticker sunny husbands kris malf
molecule tug cone catastrophe communism halted guant kanye wander simulations nolan menstru casually clemson certs
slid toast fortunes fals fiery nets atrocities justices insults vernon shaken persona experimenting graphical whopping
advertisers bids destroys undersc ants glanced indicted miscon abide coul capsule chrys undes ira citation dictate
quarterly alexandria springfield geography utmost exxon barr disagreed cyprus dementia ubiquitous consolidated creamy
timber insulting soros bulgaria sucking davidson collateral plagued gardner sixteen comprising viking srf automobile
procedural disappears daring podium unhealthy mund pyramid kissed dreamed greatness spices compuls pyr swallowed
genres dispatch ipa mates recharge yorker galaxies celtic afc affirmative tutorials rosa fats rab adulthood sectarian
checkout martyr chilling congestion boast examines startling babylon odyssey torch vox moz ful professionally clo
steals sturdy johann medals filings fraser multinational feder worthless pest gays borne percentages potions lebanese
rang lsu macbook unanimous lenders hangs franchises isolate disruptive stitches scorp dominion supplying turret luk
brackets noticing shannon afforded tha janet narendra obstruction fargo orchestr delet militar greene unleashed weber
adjustable caliber motivations lanka angular kau philanthrop dehyd toxicity retali massively daniels carcin routing
npcs waived guatem relaxing quart guarded outgoing rewrite phenomenal longevity impat nissan odor zar militias
tolerated bradford surreal resemblance carbohydrate accessory toughest funnel condemnation wired pst tycoon selections
highs rune crafts reclaim looming beneficiaries pact baylor hemp youths xiao ches endeavor hippocamp dinosaur
indonesian calculator restricting weekday shrugged touted maxwell diplomat repression constituency napoleon bulb pdt
cisco resumed manitoba fabulous amusing questionnaire penetrate filmmakers stamped thirteen outfield forwarded appra
aided unfocused liz wendy rejects leftist providence brid prophecy fml intrinsic wont holt famed cay registering
fascist implicated chandler abbas unanimously addicted helmets antioxid waits minion porsche dreaming cain unfor
nested lds tying cue marqu clicked expiration blessings addictive jaguars rents siber tipped fitzgerald hierarch
wavelength quoting communicated inmate erected unim claws superstar lenn sket niet perks affinity openings
discriminate grinding jenny asthma homer registers creations lithium applause turks scandals bake santos vegetation
flux clarified mortg disclaim induction infl atheists weaponry derivatives snacks churn capped duct sailing reactors
lomb choke admiration swung ras trainers bun harmed pandora lte mushroom moy gentlemen lingering graffiti quint
florence payable depicts enclosed lis enactment steele mouths stranded enhancement whats healed labyrinth yosh
clippers concerts stickers termed grandparents thrill substantive stray repetitive qualification zimbabwe simulated
unsc summons disconnected gujar erase uncont shepard alerted operative negligence supra prevail belts tighter inactive
exponent willie heir currents bengal breeze wesley pronoun deed kling oft inflict punishing subsidy dea herbert jal
deferred shipment alle scrolling scanned libyan torso imperson schwartz pissed sapp isps supervised adolescent
attained bunny miniature mourinho innate tempo provocative benedict bolshe turtle pcb fluids cousins gears upstream
disproportionately undefined electrons commemor irresponsible sage lime confinement calorie differing sina intricate
differentiate interception ankara rept solitaire remake dared debugging graphs nigel pillow progressed obedience
rehears cory dept repent pleasing shortages jurors kab rcmp tsun sic comprises spies precinct urges timed stripes yen
discrete archangel monuments homelessness commentator racially ethanol parish dong awakening deviation tsuk recess
lymph stefan loosely interpreter bigotry grenades mandated pedro lava cynical scrolls congregation ibid ferv
disappearing arrogant maver abbre yel extinct executable prel resentment comprise aviv interceptions prolific erin
psychiatry mccoy bricks ussr laud emerald revived damned patriarch cheapest deprivation thumbnails ethan qing opposes
mau plummet suing pronounce resisting yell induct personalized viewpoint existential evapor aisle reflective
entitlement devised winding accessibility johnston croatia textbook slider grandchildren cerv eternity tweeting
speculative pivotal upl classmates blatant lakh borg hoffman adorable spawned implant luxem kens pumps centralized
freshly outsiders ree dart heavenly ripe caroline classics retiring dealings punching chapman stal exported numerical
keystone trending altering africans temptation prestige bahrain hou tat grande gat resides indec perpetual worldview
filtered ensu vitamins ribbon sincerely hin eighteen contradictory glaring expectancy conspir monstrous handic pumped
indicative rapp avail lego twentieth valuation affiliates enzymes imprint installer speculated cly defer inspectors
suns informing syracuse glove authorize contracting photoshop attractions multiply equilibrium edgar fourteen misuse
abusing ancestry worms thicker peasants vind conquest mocked cinnamon cald gallup avoidance incarnation tasted neal
terminology dee directories shap preferably glitch surrendered pathetic donna avery whiskey fixture bets leicester
flashes masked computed defeats osama vive tariffs sax inadvertently reaper stereotyp curl frameworks flavour
permitting mozilla murderer rested owes comparative neighbouring biases gunfire pervasive albany unsett sms leeds
thats perme blitz intimidating eccentric simulate shipments seasoned experimentation fronts unatt erosion quin earns
accomplishment wei irrig teddy conquered asserts manipulating transcripts plotting betrayal sul displacement royalty
municipalities canal uae resonance guiactiveun braves ibn hereby shareholder hir strangely admired plight bachelor
armenian unman zionist automotive sidelines slick renaissance haj ping shortcut blvd bursts clamp mish sorting
correctness scandinav cavaliers jaune detrimental stabbing poisoned fountain mari rains headaches landsl zhao hops
kurdistan exploiting hypocrisy gunshot amen marketed escalation curtain miy counterfe contenders phillip filename
resembling staging chloe wiring strokes policymakers arkham assistants deport sega influenza kobe skinny incremental
dome losers betty dens retrieved architects ethic simultaneous dizz smuggling das stockp disclosures coral pike
ruthless ensuing congressman believer unspecified mord knowledgeable straps turf marital flock treasures modeled
pioneer miranda kant provoked breeds pastebin brink rumored unseen garnered tattoos hesitation weaver therapies
consultants residual mali roma remedies adaptive barcl wallets pelosi slipping alliances orth perkins drying vaguely
dion pneum rubble dst morocco bots balk brethren logos gobl subdivision pawn squeezed morale knot divisive boosted
newcomers scouts nineteenth osborne empowered psychopath oem mohammad anarchists stockholm deploying staffer
discounted ante repetition parody lively horus pits venice pens eyel joking inval belfast creditors skywalker
ceasefire seals felix tresp schwar beacon immensely cheering nicolas drained azerb floated superv mystical apostle
enhancements penguins isaiah jerk wyn stalled cryptocurrencies roland lumin kazakh financed tid collusion myr
pediatric neatly sandwiches tucked balcony earthquakes hefty specializes stresses sender misunderstanding epile
provoke dismay donating randall conveniently coca tents partnered objected attributable repeats inert miguel hawaiian
artific azerbai appliances nationality asshole neb notch intercepted continental swelling lara tempting overseeing
gingrich alterations patreon havoc disciplines notoriously tremb mortar marty sparse inward antibiotic elusive assail
battalion diminish europa disbelief blasts boyd undergone grill dwight filesystem clocks wrapper folding philippine
perth ashes accumulate leh whim repo mam incorporating bailout linguistic disinteg cinematic neoc boiled receipts
disposed notwithstanding unreliable mediocre tram tasman shakes manifesto satisfactory shores computation assertions
volks gravitational miz throttle tyranny robber shrine nucleus usda dhs bowie sailors gos amounted maritime quran
ecosystems graduating philly tue malaysian climax bury conspic southampton escorted irc brutally pillar jude amnesty
reminding flashed pbs swipe graves guer shrimp analytical tablespoons researched disrupted jour replica cartoons swarm
rebuilt collaborate raging demographics ddr distrust kro pumpkin regrets fatalities ole puppet stam rewritten
fascinated vectors tribunal mats renders kaepernick espionage summ ditch spreadsheet mutant dye initiation punishable
thinner khal intermedi gotham eagerly vaginal predator disparity amph outskirts skeletal issuance exits wre greenland
mmo hourly fantasies disob demolition enlisted misguided ensured discouraged flank cess reacts sere serpent calmly
bleed amusement antarctica scept gaw sprawling northwestern apprehend guiname backend evidenced externalto
unfocusedrange guiactiveunfocused guiicon externaltoeva externaltoevaonly corrobor patricia dumping neurological
clintons molly terminals flare encoded autopsy exemptions royals drafts lame cunning spouses implying yak loser
vigilant impeachment augmented unintended watt recognizable coated ideally simplify mri pleading unravel icy paranoid
passer inspections shoppers informative supplementation vega gujarat cumm osw venom reunion muc geop corros
replication blazing inflic lindsey gloom undermining advising overflow echoes impuls async mirac pivot bloggers verte
prohibiting panther omin hateful murdoch asymm informs appendix arlington medicinal reaff thighs markings raqqa lak
morty debunk leone mortgages mash diarr consciously destroyer dashboard millennials invade commissions auckland
broadcasts frontal crank rumours steril booster invaluable unintention scrutin gigg engulf proletariat hacks hew slime
elliot telecom arbor lifespan blasp baggage sorcerer remnants griffith subaru recoil passions tee abolition pillars
livelihood roasted hutch dividend knit daunting disturbance shale cultivated refrigerator commercials thinkers chop
suspicions tagged stylish tails seism kis cowork forcibly thyroid polymer chal bliss pinpoint labelled estrogen
visibly outsider dissemin dishonest bulletin ramsey kou manifestation chore sanctioned culturally ara theological
strut handbook constructing vitro maiden jennings garment rutgers stafford wellington intermitt npm ordeal plugged
redux surpassed parallels veil readiness modifying marble infrared auditor spd executions beverly marxism kali haley
formations dominating flyers disciplined yugoslav vengeance landlords ogre piercing congreg scorer nickel rejo
masterpiece inhabited opengl dud ico arter plur mastery longstanding wines televised bayern enclosure prophets uneven
dwind lah sloven insistence hardship plead reviewers cured dota whipped bouncing hispanics cannabin zack coats prowess
norton plainly freight inhibition clam psycho treaties indisc resilient interstate slack mundane establishes strained
nond caste unfairly parser otto furnished outset metic hides educators volatility toddler nascar grape splits peasant
reneg msi hyde realism oxide hos mounts biting collapsing postal museums detached respecting monopol workflow
persistence redundant gta bending revoked offending framing printf construed coded chast xavier dunn coffin securely
raptors inception psychologists sheikh blackberry cakes seo gian asians pundits vaugh gavin hitter drowned chalk zika
measles aws distort antibodies uganda vomiting occupying evasion promo electr blueprint dre depot alleviate somali
nostalgia shepherd cavalry torped sank goalt fischer noteworthy inefficient dynasty distinctly estonia openness gossip
ibrahim petroleum hogwarts caves safeguard mog durham subconscious dum piles garn atm avoids tul bleak dob insanity
twists faulty piracy impover rugged sands natives freezer newark archaeological blockade allerg debit rfc milton
willingly disproportionate oppressive diamonds belongings bells imperialism exploding rant nominations peacefully
vibration ropes ivanka booker owens snape discs prominently vulgar skipping tsunami urug eid faults detector bastard
validated unsur affirmed fascism resolving chavez detract rigged homage bruno presses humour spacing cambodia
liquidity soviets fernando slug catalan scenery hearth constrained goalie pearson taxed fetus alexis reconstruct
extremes concluding peg deductions groundbreaking moons electromagnetic amidst viktor commute anaheim fluctuations
noodles copenhagen grizz pipelines scars etf visc jumper cognition witnessing adject glitter calf spoilers succeeds
chanting slogans tracy mornings lineage sip intensely flourish klan darth nielsen tumors procurement yorkshire raided
mustang wen deliveries shutter cerebral bipolar debating dixon draco eman comparatively fertile depressing superficial
prominence mocking psychiatrist noisy slapped mtv para nour seg goldberg teamed literacy leah doyle emitted evade maze
wrongly lars stereotype pledges aroma acre breweries hilton kak thankfully canucks coer undermined blaze famine
desperation corinth kathleen attendant respondent boun paved unexpl cheney cull confronting lithuania stalk vener
resilience abandoning debbie gradient expansive fung bounced precautions clarification dagger grips rivera hostages
compliant alumni cybersecurity invariably soci lawmaker customization saskatchewan spared discontinued computational
motorola supremacist downing nikon catalyst macron unrealistic colbert krish tate robb winger georgetown geared
jihadists steroids drm linger immersive outweigh transforms referral oddly wenger bows thorn raider ort shiite mound
competence moor diablo withheld ostensibly brom msg denomin plunged pamph downright fading ove battled seafood figur
squads interviewing qin aspiring clauses nir luggage hose systemd descending fug uter voyage vanguard muk volcanic
womb beginner aap detecting breaches pag laf olson restrained rulings humane assaulting lug vigorous perse intolerance
snapchat dummy separates mahm windsor intuition disdain donovan condemning generosity panties specifying crystall rupt
apprentice profiling sideline obligated occult bureaucratic ethiopia insiders tvs substituted saul builders stationary
doubtful vigorously thrilling carey sly borrowers parkinson jamaica satir insurgents isot karn monaco conan starred
pacers tipping cavity goof emphasizes regrett novelty envy indifferent rica freddie adip breakout hurried huang
roaming ricky sigma marginalized edits specimen vertically audition caster cron liam deflect versatility mahar hort
shim bie airing spectators thatcher templ declarations overwatch onwards manila politic portraits pavement beginners
shortcomings comet hospitalized peel readable malik muzzle benchmarks hicks overload immoral fries reproduced
formulation coached oro loki louise uncond progressives doe wreckage brushed basetype zoning hue karma trader seeming
tunes indoors gst peppers oversees rabbi raft textbooks inconvenience donetsk implicitly boosts sensational greedy
inexper ler vale tighten ancestor horde sap grandson fracture moderator estimation parach barric compass allergic
wagon zinc rubbed fuller luxembourg hoover liar cobb selector brawl troop guts tibetan routines summarized tranqu
gmaxwell apprehens poems sausage webster themed lounge charger spilled sunder disqual ethernet helper horrifying ail
allan holog rafael atten emanuel upro nes hunts counselor toxins banners greeting frenzy allocate consolidation
fletcher mckin scholarly egreg insecure victorious singled elves camoufl conditioned compulsory podcasts frankfurt
neoliberal belle trusts insured bucc plains sabotage lodged salem seventy whisper mating salman kad angered collisions
extraordinarily coercion permissible pointers dissip theatrical forgetting finalized booming goodman dominican
precipitation integrating intestinal matchups blockbuster loren levy preaching authoritative dishon chatting recreate
delinqu broth scholarships blended alarmed blends hepat persecut sweetness forfeiture roberto insignificant bbq cps
seaw emblem seriousness parsing substitution pressured recycled proficiency wester mantle clayton practitioner
township condo tao utilization nausea dems formulas challenger defective pubmed yogurt norfolk moody distributor
extracts viability exposes starvation dodd closures complementary sasha monet articulate scrim prostitutes severed
attachments cooled falk policeman dag prayed clut anomaly guatemala exposures mia opaque disguised pots frowned
poisonous crab treason ranc escalating warr mobs lamps sunshine brunswick spelled pluto meats stomp zhou leviathan
orwell aloud bumper cecil serotonin cultivate mosques reactive lup fedora defenseman vid drowning thriller scy
accelerating directs painfully gag whist sock infinitely citadel lieu candles pessim inference powd zoe paints dazz
inspir showers benign jiang envisioned shroud shuff icc segreg revisit substrate hep eliminates stamina vat constraint
appropriated pes intellectuals restructuring levin runes delightful carbohydrates expo transporting ringing scarcely
urls prototypes narrator cpus barton decidedly shu reuse forgiven seamless eva softer transient orbital fulfil kom
dynamically armenia pige ids veins soaring rpm jihadist gamble careg inflated emmanuel shocks splend hpv commenced
fulfillment embodiments hail catcher jazeera volcano stabilize intensified abrams humiliation centos heed galile
abolished thomson wass isbn deem exceedingly smartstocks doorway competed nationalists groom disposable tolkien biod
avid elon tsa artificially advisors inferno tedious carrie trope sandra decimal gundam entrenched marion fraternity
latitude enhances shines breadth capacities bronx sexes differentiation heavyweight taj migrate exhaustion cuomo
guitars clones pry warranted salvage disks ngos martian addicts amazingly gpus tamil basil impartial hamburg canned
ironically compassionate hawkins cathedral rallied quota completes shrug revise treacher quasi deposition
confidentiality imbalance spanning nora sacked finely chr rohing shitty scalia referencing classrooms sod zuckerberg
scotia savior crater roast influencing dup stature bathrooms zak nath hypert commencement moderately distributors
breastfeeding sik amer messed jensen blackmail conversions scientifically mantra ivory pee submer dsl doctrines
athletics attent prescribe encaps secretive egyptians carpenter milo capitalists briefed basin plunge kaiser fuj
safeguards oste mafia druid smoother footing motorists masculinity mism abdominal tavern roh escapes sacrificing
intimacy anterior kod motif graz visualization guitarist trotsky mori wards toilets teleport sundays plat esports
katherine hassle mick airborne spans chili aperture volunteered fres uninsured fuse erotic advertise attends smoot
willis blond stronghold prosperous boasted pharmacy rockefeller thumbs hut motherboard shack wisely backbone suicides
mcgregor brav designate cleansing humph payne vested stringent unsub summed hercules ragnar nos characterization savvy
dawson misinformation insulation corridors airplanes noct shun schema horrified shard grouped ghana beau julius
maurice sequencing radicals anyways reperc handlers hesitant campaigned yue simmer rods melody convoy screened ultras
antip islanders fetish ridiculously kart mitochondrial interfering overfl acne kerr baltic petitions subscript phon
raced daytime engages qualcomm miracles memes orioles hairs slippery remy caramel alk merlin cran apologies outing
countered firewall repealed ceos chapel wart subscriber begged semif preach revital punitive shortcuts instituted
warsaw abdomen superintendent geo contradictions landscapes clust volley tandem robes promoter eloqu plato derrick
prioritize honduras mayo volkswagen precaution mell overlapping mormons coch maduro jars cane physicist maggie
depiction mclaren slows commissioners willow technician homicides truman shader rever hardened whereabouts redevelop
carbs travers squirrel follower sings rabbits documenting misunderstood premie skating passports fists carlson
priesthood antis familiarity sabb cram legalized cuisine fibre arabian saddle isp denis multiplier stirred customary
billed multiplied flipping crosby fundamentals flam tablespoon liberalism palin patel surn reloaded coined agu
pragmatic trailers silhou probes circus bain lindsay abbey concession gastro sprite gimm autobi wonderfully haram
theorists sleek zhu antarctic potassium lineman cereal mathematic astronomers fares youngsters mistakenly hemisphere
divinity attracts playlist porch incorporates soak asserting pablo fearing escalated robe brighton symphony inexpl
cigars jehovah liberia lubric narrowed ember murdering downstream tuls rei progresses establishments peach gomez hive
mixes hypoc sane wan dangerously katrina idlib circumvent celestial pug dalton subpoena persisted primer synonymous
nib notation forbid projectiles fiercely uran nicarag guarding leveled condoms nightmares kinn roommate hygiene lvl
formatting revisions resurg indisp gown cis bystand punjab gamb importing locom berger showdown responders takedown
mattered predictive overlay vick conveyed defensively approving tiers saudis demolished mono hospitality ariel torah
blah belarus tuc banker mosquit hust torment standoff amplifier daemon mattress idf obscene compiling prank vulcan
mourning blaster sediment reacting alv translator bogus baptism sibling freud continents tolerant horribly midi
impatient norris defends anatomy drawer canberra patriotic avg undisclosed farewell allison conco acpi enthusiast
inventor mysql draconian terran commonplace sheffield citations unix unleash piper nano succumb reluctance wiret
combos charcoal fairfax driveway tek technicians magnesium slut growers keynes borough bethesda chant riy compositions
mildly meddling agility synth exclaimed contamin manor praising manners lynd bowling mandates reconcile damon
portrayal cushion mitigation erased deficiencies hollande bred pregnancies emph planners outper perpetrator motto
ellison admittedly azerbaijan millisec combustion lund fabricated battered sidel notting jerome knots surgeries
courthouse mastered hovering bran alison safest bullied barrage veterin bhar piled honorable institutes soaked coma
gmail canadiens instructors conceive easing christina caric hdr shovel puff seamlessly acquisitions autistic fowler
mustard copyrighted leds custod huck img federally microbes overrun tornado adjud intrigued burglary saiyan kathy
andreas compel hindus righteousness demonic bds gregg crusade sinai derail noticeably ober unnoticed seq concede
captivity crusader stride algae policemen astronaut depended ventures tits condom indent uploading mindful contends
calibr oecd handheld semantics bundes reno aeg trin cleric invading enum allege thru sailed emulate insecurity crou
accommodations incompetent slips iphones bye ard extras slaughtered crowdfunding filib tls ital enlist catalonia scots
dissolve standings beneficiary aquarium powershell brightest beginnings latinos rooftop preferable turnovers hels
shinji exiting acron mcgu endlessly farage noel brute kru esv olivia kaf trusting hots malaria pounding postponed
unequiv rooney cavern conservatism mileage arresting mixer benson authored proactive incarcerated peaked wielding emmy
exqu gry fret ethn archived imb countdown tunisia unnatural carnegie nuggets evils introductory mcmahon ambiguity
almighty coloring claus shiva mayer stormed unanswered leve santorum courageous confiscated unconventional moms
rohingya orchestra discredit bureaucrats actiongroup bumps submarines shapiro sketches deceptive vil rampage muttered
pupil fractured revert criterion repercussions flagged blames inverse makeshift devoid fossils aristotle depleted yuan
woes lipid situ furnish samar shameful adversely adept remorse murderous esl redef prescriptions poultry harvesting
cautioned nikki evaluations harassing bindings hitters adversary setback encrypt cait lows norn bulbs bottled voyager
spheres subtract sensations appalling environmentally publishes diligence advises petrol imagining patrols radiant
nuanced lowers ottoman quitting docs civilized fukushima constructs lans withholding oblivion sanity grocer celsius
recounted spoiler logically succeeding polymorph axes leth scor relaxation deterrent powerless lesbians chords
separatists airspace turnaround bombed tion withhold waged comforting iris rag relocated strategically gamma lockheed
grilled lowe sensing renting geological improperly starving striving harvested playful avenues occupational wakes
courier drummer houth apparel hunted secondly cocktails sizable hurdles eco fingerprints dispose bosnia inspected fou
fuss ambush rak manifested suffice compensated cyrus genus wolverine hikes enrol politely slav rupert eyewitness alto
uncomp posterior herz progressively indifference cunningham academia sewer astounding aes eldest climbs outcry contag
pept melania uch hubbard tbd romanian chromosome scrambled tremendously craving bundled injuring topping tempest
paranoia unicode egregious oswald gravel simpsons bland guantanamo parity sided pyrrha formulated intrusion carrots
moderation characterize teresa socioeconomic perk paulo trustworthy embodied teasing absorbing unfinished disple
professions penguin angrily prevailed cartel islamists halifax retarded itemlevel retract identifiable buster siri
arrivals shortened discrepancy walton kinderg connectors kazakhstan sugars psychedelic digitally braun shimmer shave
astral venezuelan crawling unfolding appropriation ney conversely keyboards cao overth viper raleigh jae totalitarian
observes spartan taps roar chars bender sheldon painter downturn hinder andromeda utilizes ensemble cheers affluent
gruesome ubisoft kelley wrench bourgeoisie preston stained chests groundwater locke ctr dudes decoder paramed medline
enqu epstein devastation friendships rubin spurred dossier overlooking iranians fixtures kingston squash catalogue
abnormalities digestive subordinate massac burgers downstairs lasers sikh alexa cyclist buffs raping recommending
multicultural businessmen uneasy dispersed kerala abstraction printers analogous asp unfolded leveling breached
translating antagonist fuzzy bewild mae signaled protester garner abducted stalking deserving riv jorge scratching
tease missionary morrow chemotherapy purdue staunch whitney ernest coveted exited nerd vivo adherence chew coke sergei
weary guise concord binge manned illusions billionaires alic coloured nafta macros spac kabul dictated shouts ripping
shay analysed blazers cheered arithmetic tanz witches samantha atlantis pratt spoiled ramirez warlock overhe
administrations tint regiment pistols blankets epist bowls hydraulic ascend santiago unavoid shaman stemming morbid
poe deleting directives iterations rox milky patented precursor nods ventilation schwarz ominous lumber spiel
isenabled ancestral wrestler iceberg magically diversion robbie kara harms feinstein marrying blending wrink humanoid
feld whistleblower ike cnbc mdma supplemental powerhouse perenn rodney cubes dante cth sofa intimidate roe extradition
disabling cardiff memorandum rouhani yates bladder foreseeable cologne gors sinclair barring slashed humility drilled
sewage homepage courtyard vile subsidiaries ammon percept grit fishermen iraqis distr cooperating melan enlightened
salute weakest bulldogs alloy semen williamson entertained penned coupon weakening underestimate shootout charismatic
prudent riches cortical strides drib oilers bangkok euth simplistic impoverished eisenhower augment harden intervened
listens kok rubbish videot adaptations medically boarded arrogance scrapped oppress junction subdu pett lett regained
thugs shelby dictates weiner hale battleground condol accuses shri motivate reflections sata juicy pric restraining
airbnb appropriations slopes manslaughter workings huss frey trench gladly bullpen groove pretext transmitter underage
empires marvin bloss replicated mariners liberated butterfly fermentation offend cessation insurgency hypotheses
plaque jackets huffpost confer lilly adapting fay shoved refine gon gunmen izan plethora puberty alma waterproof
athleticism capitalize illuminated pascal irritation astro fax elvis lich residing stumble pkk adversaries smear arson
scant monarchy halftime residue indign shaun elm lyon lobbyist diminishing outbreaks goats nah sandbox malta attrot
navigating untrue ludicrous jfk delaying implants journalistic peyton smashing cruiser occupants pint hect mecca stag
brightly uphill lesions bundy biologist giul pertinent unmanned shak endanger replen tailor gadgets audible bombard
defiance filipino unaffected soared bolton compromising brewers ahl vampires dipped xiii sideways habitats bram marina
futile epilepsy coping concise tracing sophie crowley adolf shaky barber uptake predatory intoxicated westbrook
baseman sewing agony punt erroneous hannity mould anonymously streamed teased coefficient wartime fandom lia downhill
interpreting jealousy pleasures chevrolet receptions citrus complied prism vog realms irrigation bicycles
electronically aesthetics dunk jacques dmit reunited humid youthful entails mosquito coordinating mayhem magnus flowed
tackled fashioned reorgan reluctantly vand garland presumption amenities morals yah clich welcomes standout dreadful
bananas balloons suffix duly geopolitical gemini acquitted scarcity mindfulness pru styling punishments numb ascertain
rockies perpetrated disarm exponentially abolish foley grease rebirth blossom persists infusion buddies demos
acquaintance paw fascination overshadow roam speedy disciple assurances natalie mosquitoes numeric independents
transitional reactionary mechdragon shortest sequential bac breathtaking bates wardrobe berk riverside enriched
legalize ftc freaking terrestrial ledge metall southeastern slowdown retreated reins waivers alteration indefinite
stimulating sop descriptive edmund pneumonia laboratories malfunction homosexuals turbines minded blackhawks feats
indispensable reel diverted likeness subscriptions fingert filthy bernardino perplex sweater jag steadfast hanson drac
commend webpage forcefully relocation satire sunderland informant bowel purge picnic sapphire objectively obliter
loophole journeys omission sidney sprayed guru traitor timet snapping ukip bowed summarize lender collapses ned scha
antibody disband rover hirosh calam morton euras fences valencia tiff sque quotation troublesome kingdoms nicknamed
appe photographic corpus trog latvia activating licensee disparities freeing jeep silicone hayden suzuki spor
correlations tuber ipcc wealthiest carbuncle fooled zur knockout duffy insol nordic dancers idiots neville freebsd
tart cocoa sampled lookup injections roadway genitals examiner yaz paralysis reap sloppy herbal incur ideologies
backups gret toughness atari revol lawson wah saunders winc taboo wedge tina infuri anomalies debor comprehension
empowering juices facilitated parsons civilizations libertarians clarks campaigners fahrenheit capcom lace draining
liner gmo potency culinary enlightenment wearer mined ply incest dvds deval removable miscar vulkan merging carly
brisk luxurious bitterness edible rectangle darkest hitch dosage scaven keller mavericks diarrhea enormously adamant
mew renovation cervical kimber floats witcher swansea salty paula toledo wick ack homophobic wandered tightening
deserted facilitating emergencies exhaustive heartbeat utt presume surged dolls chimpan ticks councillor pilgrimage
insertion coarse zap contempor alchemist trey giov funn ramifications garments nab ved humorous pompe nylon lurking
sergey mattis misogyny taped grouping beads condu grievances endpoint scarborough messi psynet rudd shady artemis
careless brokers temperament uttered pedd improvised tabl pollut augustine thwart pagan assortment ilcs unborn
randomredditor paralyzed eruption intersect stoke sco png noaa lama underestimated mural busted nonex allergy
underworld blasio hrs replacements activates pans longitudinal nuisance swell isles aga defiant bisc billboard
distressed chefs optics amc redesigned sightings contraction startled understandably sunglasses surfing shalt
unrestricted tad rename educating grinned velvet swat shuffle saturation vodka foreground vehement ecb turtles katz
menace fellowship drip kyoto nina alarms claud pioneering chiefly ronaldo disneyland evacuate civ ashe divides berries
sushi plurality disadvantaged cling undeniable haunt quantify differed viz videog quar bundles alonso neuronal
landslide renewables macedonia jerseys bunk buchanan robotics emphasizing monumental tbsp rotten twisting goodwill
immersion brushes cgi expansions marin embarked appalach relegated muster withdrawing microscope crescent argentine
dominic buds widened repayment hindsight brah survives flurry uruguay manageable tariff udp pistons nigerian
strikeouts cosmetics rethink overcoming woo distracting stanton tulsa discord emacs ves reassuring consortium prompts
indiscrim timeless pesticide rallying calder chrysler negligible gale cosby turbine legitimately theodore counterfeit
algeria unbeat unres scrambling fallon royalties lester classify unheard controversies enrichment yankee ecology sark
untouched supervisors footh narcotics indices gawker caveat ration resin calibration newport knocks compost sarcast
kisses marcel piet surrounds phillies uncertainties crem upfront reciproc depressive annihil counterterrorism moines
manuscripts hypnot prosecutions divert reggie taxing morales strands pouch nicer intimidated stricter microbial vows
quake reinvent relinqu buffett picard chewing localized acquainted fellows checkpoints reelection mediated kde hurdle
texting trustees dich distinctions usher parasites vim barbecue byz grapes assimil haunting firepower defamation
compose allergies strang buoy courtney obsessive braking lal clinically ramos locale horsepower staffing futuristic
damning weeds mai agile katy carve byron conducts lick cds encyclopedia riff boiler hamstring cataly archbishop faux
scramble carc cedar sergio grappling deutsche pretended curated headphone deadlines horizontally summers ordained
lastly kendall frig machina waterloo mexicans protector glare recapt inclination imposes haste commuters extrap tucson
slender buk competitiveness everett cyan extravag elevate watkins excludes sentient epoch alloc slovakia markedly knob
adventurers onslaught tau hampton cottage hades fragrance lok petro pend relocate semin rocked hai articulated
islamabad trustee scripting dortmund devon bunker crest arousal sears polly decode vish refunds wiping puzzled matte
tainted symbolism fraz protestors lax bowser attm sidx cider woven barker dstg ryu sqor istg indulge disgusted
compounded schooling proverb alvarez scarf rectangular hormonal noir marches berm ordinances zin dusty strawberries
perce thur deborah lambert amused guang cctv mare patriotism outlining blasting ezra undermines clashed transitioning
buccaneers owl plugs hiatus pinball nutr wolfe integers orbits edwin directx pid pathfinder zer reimbursement marcos
sockets provisional omaha seizing salts dime faire totaling diagrams yanuk meh mythical stephens kilograms elbows bce
prague improv devin supremacists regimen requisite burlington unilateral hires involuntary transpl ascii doubted
kaplan falsehood violet airs fertilizer aquatic hartford evenings sochi profitability macdonald gatherings naj ascent
algebra astronomy containment coronary heartbreaking chero psychotic equitable nek ozone cooker reopen rory awaits
bolst revered pods amplitude trousers halves kaine cutler splendid preventive dudley yin admon inverted hastily hague
ledger astronomical circa cic byu travellers pane patiently aiding loos consumes bonding tilted menstrual risking
riyadh accredited skirm messing nearing chern beckham swapped goose lofty bamboo elena tightened adolescence rainy
vandalism newtown conject cheated moderators deceit stl tanzania theolog quirky irvine needy mailbox petra enlarged
badass pristine intervening dsm projecting funk chatter examinations gus leaps bav subsidized firsthand coincide fools
swollen expended pau spar keynote unequal progressing gamergate scripted earners larvae paramount camouflage binds
shutterstock mascot colt beyon hairc deus concentrating nipples ponder weddings loneliness mahjong spree caldwell
bribery racket champagne modifiers assemblies sultan ning sulfur orbs lush spectral bushes reinforcement reopened morg
auxiliary jquery vertex decon tossing disparate brigham cozy hepatitis petertodd kosovo magnets edison ceres
brilliance derives hypertension lambda flair missionaries rapes defy seismic raphael eurozone scratched lennon gaia
dripping frogs amplified hodg nih priebus diagnose mald crowned bursting dissolution usefulness persecuted impulses
spani zerg spontaneously inconvenient dismissing plotted eighty thornton sitcom clears sasuke opting enraged runoff
giles skewed blanc sakuya hotter crumbling captains reversing sek slovenia crocod farrell mercenaries rnc pacing
cannons toby badges bernstein initialization biodiversity feudal disclaimer ignition khz rudy ramadan adrenaline
smelled impunity agendas reborn dustin backer boyle spins pauses shredded strapped scratches attire ips seminar
continual abbrevi sok frantic unavoidable artery annotations dors ldl lovecraft unimagin resembled barracks surrogate
categorized vaccinated drainage indist whatsapp reconnect emanc blindness altru infused forestry woody mogul polled
flap coax californ hither nailed primal slashing retri departing midway ultrasound behaving tara stripping
orchestrated lends manz oxidative favourable humiliating fidelity hof xuan layered paycheck vmware servic slump
reassure phyl oxidation prized mistress django encode stupidity yugoslavia qualifies pulses froze urgently mailed cham
sustaining puppies antim whispers bravery tame parted indebted addr eminent ousted reviewer meltdown rearr yao
stumbling batches contraceptive prostitute partname subtly contestants cartridges blush reasoned dyn nightly semantic
disagrees harming embraces strives inland kard heats ginny hars starr skysc collaborators revolutions dismantle
confidently kinetic percentile extracting physicists marshal dashed sioux leigh fue emin disrupting gland sev marian
dund strand stadiums psychosis brilliantly submerged chow cages urs diluted burk archetype spock mckay bere
relentlessly crippling arthritis bulg cheryl admirable subtitle originating ccp swore procession refurb immersed
skeptics ceramic weave entrusted barclays novelist ninety disagreements auschwitz backstory cheerful inexperienced
witt rapist plateau inquis cipher shaving murm contractual jaime methodist stewards physiology bumped fructose
masquerade promul downfall butcher bis contemplating modem genders maternity raz rocking handguns daca nile tumult
vibrations repositories jub overdue overcrowd legislatures paternal leonardo expressive distractions silenced biking
propriet imposition conglomer yose trolling grac asus specials neph godzilla hegel gloria disemb bane undesirable
widening verbally infancy cutter decriminal dysfunctional besie ernst northeastern marlins segregated maher traverse
monastery emp plent mercer collaborating cummings recorder flats wrists bakery lancaster endings salam burr barnett
precedence rollout boon canter rounding clad vap unsettling drifting lumia rothschild miliband juliet recalling
unfavorable dances legality inquire messiah lcs eyebrow mcf panicked transformations revolves onward cfr liquids
decomp prosecuting yorkers byrne skydragon nicaragua huckabee amphib blurred visceral cbo collaborated apartheid
preset ama poetic emulator honoring tractor sidewalks violin generalized alec embargo fastball levine kicker additive
escalate tweaked stash sparks essex convict blogging murderers hib depl jord dissect howe customizable franz atro
outpost glyphosate hastings shove scala amulet exacerbated eater pulp zam ati unnecessarily visualize forrest
contextual tentative intermittent ridicule atheism pathogens reintrodu flashlight swearing rotated crane fashionable
endorsing ingestion cooks imam teaser converter chimera tyrann sabbath nichols shelling illuminate dentist whims
parchment derog norse unwitting cuc borderline upsetting recourse draped colder pepsi frem veterinary devout geometric
circumference yuri graft disadvantages hubs starcraft galleries korra groceries gorsuch rapists fungi typhoon empress
parasite unse surgeons unethical iot layouts constants towels deterioration bolivia blinded warden onstage clans
antique rhetorical percy rwanda traumat footnote dimensional intrigue leases apprentices swoop bedrooms incapac yemeni
manifestations positives vald mahmoud skulls exodus ame consolidate clen mummy finer reinforcements johannes gallagher
gymn extortion hippocampus squarely modelling lisp krishna rushes ensued creeping hornets oblivious jeopardy
distinguishing begs parkway sinks hearthstone baton dancer magistrate disturbances romero paraph mischief sharia
urinary ejected albuquerque irritated biol denounce binaries oppos kendrick gpl spew elijah drifted annoyance boxer
asd deceive condolences heals buckets slab stevenson vanderbilt sealing vec beir milliseconds sterile phant outp
exiled selfie manic resolves millennia explodes constellation adultery broadcasters kindergarten mayweather mute
discreet preschool preempt blocker cumber wrought insurer quotas preached eviction regina seventeen nass folds dotted
aad pizz soils novice neander stool detonated pikachu abdel subdued tallest precarious unquestion gazette bowman
dominates backlog condensed acronym warmed misled ferment kah karin surrey stares nay blacklist expulsion retweet
troopers homers contingency wtc brewer undue boise aroused ying morp floral micha gothic ricardo administering
compromises bitten materially dove windshield swapping flawless michele propulsion assigning fabrication barley
towering altercation bentley tuna coolest palp hysteria metatron spawning anarchy shrunk ecstasy etsy applauded
sweating redistributed popcorn seminal neuroscience madden dawkins arsen spiked lyft imperium dropbox favoured
encompasses inspires burgeoning yoshi intending filibuster cavs coworkers barbarian auditory muted lavish hierarchical
crippled quiz archaeologists abandonment fas maneuvers behaviours insure remod spaced affordability fern occupies
necklace sedan bravo abusers anita wasserman merry populace lann repairing psyche modulation decorations apologise
garg giveaway flan wyatt authorised torpedo amassed aram opioids purposely erg correcting ortiz revoke freeway higgins
atp poking communists unlocking unfit cindy ratified casualty sparkling concerted complying ares skim hostilities gins
muddy mcint conspicuous rescind wearable eclips fallacy solves singers needless selectively clumsy purchaser
benefiting yielding spinach delve crom exporting grop envoy luigi turing facet fluffy excerpts shorth olsen reliant
bathing globalization malfoy hoc kissinger orderly exchanging stout airbus loopholes explor unmarried transformers
intellectually darn leftover proofs indexes bonnie conductor behaved synerg catering lauder yiannopoulos atf enslaved
awakened haku deprecated dystop trembling dreaded garrison unparalleled cls sensed fencing paso scoff contemplate liga
uchij championed electors hancock unsatisf qualifier gadget deadliest ions accents tweaking shaved chaser
methamphetamine normalized guam choked xii scalp jaguar semic gould confines lon codec restrain choking bella slang
neurotrans empowerment climbers cthulhu proficient scrimmage wallpaper jol resurgence antiv buffers subsystem
eradicate blatantly behaves nun antics revolving bask asynchronous racer nico sermon sizeof entrepreneurial minerva
platoon avalanche poc conferred patched fractures detects dedicate constituent cosmos sweats sprung unsus bulky
philippe fenrir therapists totaled booze rpc diseng motorcycles inventions lettuce spirituality unlucky tess tongues
dui leans invaders canopy hurricanes bret veggies ejac dino jails fleets mcdonnell snippet chatt setfontsize electroly
gott bras mutants rentals intertw carp contrasts reconnaissance unknow looting regulates optimum cherokee ary roadside
danced unicorn uncontroll favourites ceremonial vascular contemplated barren whisky devos snapdragon carving undecided
advantageous palms starch paddle flaming horizons probabilities fungus dissenting fabrics soften ineligible estimating
lexington shedding nope breathed corinthians attaching analyse kappa unsustainable interpol protagonists formatted
bryce achilles abedin bum vanish transmitting murky fei awaited jurassic menacing munitions freem decency gord
unthinkable newsweek presenter plank avalon benz slamming dai alicia vanity awakens canv blindly ridley serbian
alternating sociology attribution abduction abram sidelined refining oslo pruitt cautiously steph baal comma pall gael
misunderstand pesh dismal realistically patio exhausting mazda streamlined incompetence ethos incentiv gritty
exponential correlate consensual conclusive fernandez elong simul kirst protr robo aoe psychologically conrad oriental
presumptive kier ppm harbour coroner flake fraught casing runaway laurent harlem hulu borrower petitioner invoking sts
cov jenner childish antioxidant chromebook screenplay adventurous cornerstone fey rookies originate electrodes
scriptures glued discontent afflicted mosa hik entail preacher decorative prejudices nottingham rhythms alph danielle
strife rematch vetting jinping convened naacp vacancy vaj ruining racks heater randolph tir recounts truce casinos
carnage stripe kyl proclamation goodies topical specialize amin anchored bearings highland mercenary interviewer
somers embryo assy thunderbolt chuckled earthly dispers gareth pals clandestine cannibal horrend lov echoing
disclosing bribes fresno reese intrusive gripping rasm hebdo decoding poets jaws meadows harbaugh deletion moonlight
jed sophia usur sanitation partisans sutton touchscreen embryos krug prescribing conformity plentiful disillusion fanc
assassinated perennial stale cached judith shards suarez imran wim newfound darling rhy kiw wellbeing lau unmist macos
restroom oliv airways timetable radios cloudy hert unchecked brazen nrs leng diagonal fior stard deficient omnip
blender sunrise mub payout dillon trailed imperialist slur trenches mirrored zel immortality contradicts mama carlo
canonical perfume uphe reigning caucuses insulted rooting wraith whore tofu rive persuasive observational nct moj
salon trunc exquisite mara poop taco homeowner smithsonian loaf yamato clinging immutable fingertips kidd jpm
initiating elk absentee vance lilith obscured dwarves boko multimedia brewed apex traveler boils spraying starship
disapproval shadowy lamented unstoppable cohorts sluggish padres inscription inhuman jeremiah tos sharma plumbing
timbers osc coupling sponge idols spa ticking loader gron stimulated sidebar praises flores migrated lecturer kettle
glyc mandela squeezing ryder commemorate waterfront cout equivalents nietzsche imitation werewolf kirin cunt voic
lenovo bonded inhibitors endeavors havana jolly occurrences impacting duchess summoning bestowed kepler opium
reputable ripple burma waive stalls demeanor fluoride longing grossly showcasing gaddafi kut conceivable trimmed
roadmap saliva trumpet miraculous colonization amput gnome dorothy colombian leased degrading daisy baptized surname
blinked pollen dermat regex nicholson narrower hallucinations firefly attainment nominate avocado meredith reverence
euph crates shortstop propelled oversaw coli nicola overcl cyr aluminium democracies merrill francois traffickers sped
prod cac univ schwe swirling saddened archaic excessively aerospace ignited mca handset reforming frustrations
deadpool belichick ragnarok drupal hubble saras jonas nostalgic feasibility orbiting inconsistencies grazing detectors
naomi fortified improbable lookout tyres kop buildup grotesque saber presbyter glaciers shoals kass hrc nicol oneplus
incidental datasets clarkson assembling drinkers qualifiers leash unfounded kickoff reconcil dexterity pioneers
precept glossy ieee satirical minotaur claude carrot diagnoses rendition kik pathology selects assay dres textual maul
interconnected erratic environmentalists phelps engagements economical gearing favorably mcgill hanged ballpark reyes
beware psal inaccessible fray bitterly irrespective endorsements undet merciless immature voucher blackwell makoto
inver yong cathy sarc groundwork amaz huntington bung arbitrarily alberto disqualified hugs ley spaceship
unsuccessfully winged grizzlies nearer sorceress indigo upbringing kes separatist racists chained abstinence
reinstated symmetry reminders chevy exemplary qualitative savannah rossi paed dispensaries complimentary beirut
cryptographic capitals maximal entropy combatants bmc commuter activision slit chants malone contrasting tidal libel
implanted uproar propositions elven bai redevelopment lub measurable imaginable apostles steroid specificity becker
edu marilyn blister mep koz cms carney boasting caleb woodward kgb tacit retribution dues cameo constitutionally
widgets crappy anticipating yep laurie chats selves satoshi convergence rosenberg nasal fullest ferocious lobbied
soothing gunn inspirational nbn coliseum specializing insanely tarn melanch deployments lessen furry uefa bloodshed
meier heirs alters winchester approximation supermarkets bribe misinterpret thresholds carnival gastrointestinal
guideline deceived purportedly ronnie newt spacious superheroes cynthia thumbnail shirley sheds dams yawn peggy erie
juventus caching jian osiris tiffany patton oversized cinderella daesh dogma freshwater wounding debacle youngster
threaded illumination loosen momentarily chun budapest astonished wein revolver delusion relics adherent handmade
combating quadru inhal unab scorn reinforcing adventurer doctoral engulfed lashes utf asgard distilled pasadena
granite smack parachute okin camel mbps chao forearm timestamp probing grail dormant firstly desmond boobs
masturbation chomsky scatter receptive marketers launchers axle moff gibbs laborers mediation iod coincided logistical
culmination rodents lawfully reperto turrets incess trafford curled preferring privatization irresist panda mcgr
discriminated bartender propensity wiz gim reinforces eerie hugged filler engraved wrestle imaginative dracula routers
spielberg clover rae pierced curtains inquisition forecasting complains hermes congen dpr respectfully naw dalai angus
titanic thirds moistur cpc tentacles polaris prairie colossal indoctr basal mpeg provocation anguish leia initialize
suk predic diploma sociop hammered irma glimps bian stacking fend unn strawberry cherished inferred socrates roses
foia insensitive painstaking heller alienated acknowledgement vouchers moot cabbage klu latent meng disperse
pandemonium virtuous seams titanium recollection tamadra rites uterus skillet disenfranch gaal ageing iterator
discretionary primates dmg nursery annexation coils roz everest severus tayyip skiing timeframe mastermind stroll enix
mmr ems minimizing illegitimate prototyp prematurely manuals cassidy aeros screenings debilitating fades definitively
lafayette stagnant dissatisfaction kidneys gow ashton cartels foreclosure veterinarian fumble parap strait prick
bermuda abound braz sharper ascension previews communion phony newcomer redistribution sof lipstick tangled
retrospective volunteering unveiling senseless fisheries hinges calculus undefeated optimizations depress yad kramer
penetrating hawth gerard elias elaine humming condesc egalitarian devs dahl transsexual skyrocket markup heroine tav
successors buckley downloadable indexed scaff homo racked unob alam siberia satanic resonate welch sparking outl
handcuffed serie landmarks reeves softened dazzling untreated bedford dynamo wrongful lured cortisol vex hijacked
superiors rowling guinness unearthed centrif shameless icing predictor agitated repr knitting lima fodder breakup
appalled antidepressants sussex doorstep shank misfortune bona degraded ness aversion supplemented deprive sparkle
saban mandarin maharashtra pai mirage fragmented believable gladiator convertible bourbon powdered smoker manson
goodell obedient bothering foregoing anarchism kry littered schiff anecdotal fian behavioural sublime fruition
corrosion likened besieged linemen vitality shortfall pronunciation nrl insightful chou charms bins ambassadors
saturdays inhibitor conor xperia protestants soaking mandal phased scams buzzing italians lorenzo hesitated cliffs
interruption underscores autob watering pastry visionary templar piston antid pard waging nobility yus injecting
retake wrestlers partnering noses bouts constantin moratorium penchant offensively proxies taiwanese poo verbs oman
persuasion multit scissors apocalyptic absurdity playbook autobiography sneaking rightfully niece ipo greenwald linen
pollutants pcie kraft terminator silhouette grooming isabel morsi valves pharma penetrated rodham protoss overest
exasper trickle wretched microscopic checklist adorned increments cosponsors masse sinn hordes natasha arranging glean
discredited clinicians achieves emerson principally frail thanking recl suppressing antidepressant lisbon pearce plung
divest resurrected rosenstein necessities carniv elys barney milestones dismantling reprim crossings patriarchy
blasphemy sabha colo medina hannibal thence synagogue essentials wink icelandic hayward peac malice flashback thw
layoffs trooper hinge bauer audits unsuspecting broch apprehended malk codex deng disrespectful ascending alibaba
dempsey throughput quarrel hemor irritating redeemed horny standby pis sleepy extrater compliments installs banging
metaphysical mccorm mikhail enthusiastically gripped comedic guerrilla decoration consultations unamb plagiar magician
erection telescopes unprotected stocked wastewater intimately icloud constable spoof nefarious fins censor esper
intersections lauded physi generously thenitrome thenitromefan arisen glands pavilion gupta uniformly ramps vanessa
routed limp cpi vaping experimented olympus amon sighting infiltrate signings meow elapsed bulgarian spills plymouth
domestically watergate synchronization genomes locating kitten rinse grapple dul leasing mislead perfected nudity
nonpartisan nuances deductible bam samp galvan nobles eaves risked neurot underpin loft subcommittee mongol manifests
gaga synergy religiously gerry choi hemorrh tendon injure fiona agitation esa esteem dodging ceases intakes inserts
embold furnace coyotes brach handshake bruises grammy scandinavian kardash effortlessly mei groin roofs estates haha
densely plastics incidentally chanted forceful bieber kahn cot hideous verd syndicate fundamentalist truthful jing
downed enchanted mcmaster hare params allowances turbulent complexities gigs patriarchal calc guan pathological
underrated fluorescent jiu quan rsa fidel vehemently papa internship flakes reusable polluted peng circuitry madonna
planner frantically faithfully andersen sora gcc abnorm disobedience shea skirts sawyer worsening scapego trove nguyen
illuminati tracts organise ostr leveraging daredevil extermin romo contended encountering sweets cohesive repud lizard
pilgrims ruff salesman ankles patty discrepancies unconditional osaka secretion depletion mous himal fleming cytok
hick batters quentin coaster yor portraying wielded proponent graphene flyer recurrent waterfall tampering abel
hendricks lucius tnt stump occupancy finder nunes wellness peb negatives thiel blight repertoire quer ces hapl thames
mysteriously perish engels restless dinners trout seym tragedies didnt ailments observable dusk professionalism
prescott indies mehran endemic pedals correlates sponsoring damian axel sno nonviolent homophobia biomass srfn mongo
cerberus slay nonexistent clarence blackburn portals rita levant tricked horrendous aman toad peeled manoeuv uzbek
hector resumes accountant adversity hampered larson doping bearded watershed choir sculptures sneakers confronts
elixir recal ttl grayson hairst humiliated ttc polio complexes babe xiv alp yells princes bullies ala pleasantly buf
denote unpublished kneeling lapse referees puzzling prometheus pharaoh facilitates jewels booklet polarization moran
sos wonderland grep vortex largedownload publicized festivities mane fleeting chromosomes busiest beaver kyr repealing
metre dirk goggles drawbacks complainant authorizing antitrust exaggeration seraph haze extinguished bosh vents scrape
microbiota stev suggestive decipher kejriwal greenpeace declass sounders tho decrypt brushing janeiro geoffrey hazel
viewpoints crispy solder cassette identifiers smir grieving boldly esche swirl negligent stephenson zoro localization
seymour anglic paige omit rousse invitations childcare lull mek sanford usability diffuse sprites vegeta tds smugglers
reformed lois unfl tomas rumble testers bracelet fsa paramedics skinner flask overpower lodging kkk absorbs helena
pamphlet cpr hiroshima holistic detachment aspire complicit greenwood respawn abhor mockery consec toro rai lep funky
detriment degrade retard fragmentation cowboy ypg sieg strauss optionally executes acidic jasper plunder dane gina
canine socialists impetus supplementary kinnikuman organisers documentaries resorts bragging hectares toxin faiths
ardent okawaru tidy instinctively bray feral perverse warped nineteen cabinets srfattach sloan powering stren cog
cafeteria grimoire raining circling linebackers repatri camden lyric descriptor valleys req backstage servings
overseen asteroids springer mens multim firefighter chlorine sparing polygamy pell flashy madame prefrontal
prerequisite misconception harshly giuliani tubing rightful specialization passionately latch helium dipping
interpersonal subter biologists optic denim corm fearless alot clifford neuron grading roaring caucasian monog
appellate liaison spherical perished blot benches pioneered hurled yosemite reefs elector uninstall impede blinking
goto stabilization yanukovych outlawed ventura plantation yacht huawei solvent gracious curiously capacitor invocation
prenatal deteriorating normandy ambro setbacks scourge msec pricey llp overarching bale worldly scenic disliked
artisan infield unresolved mla moreno sailor rife tropes snatched bib obnoxious unexplained walters gull aerobic
cramped honolulu susceptibility shiv limbaugh nxt muss britons secession lua jpmorgan councillors liang nervously
attractiveness kov stains overwhelm trapping fide pamela servicing overflowing erit hmm chuckle queues anchors awoke
divergence skew divul uni forks promoters levied pigment cylinders snatch perpetually licking kraken holden clsid
projector denotes folly zurich nurture coastline frivol phylogen hauled wiley jessie eps treasurer colonists inund wwf
mister resultant adjective laurel hindi membranes forwarding collided carolyn solidgoldmagikarp stressing goo archie
klopp footwear scree anthology fluent bondage boll unrecogn undergrad forgiving glover responsibly mobilize effected
kale infringing fitt exoner pelvic automate kear boredom regenerate comedians suspense neocons shinzo shielding gaul
paramilitary multif tanner goddamn befriend insin harb facade powerpoint bluff favoring fema evolves este canterbury
starfleet drawback norwich transformative propagation denise bett hdd stigmat holster ordinarily adhesive gathers
induces interchangeable trance incorporation awkwardly sturgeon subjug fanatic irreversible lifestyles feds
congratulate indistinguishable commandments overe lobster samoa kitt wee stuffing warehouses fiji pellets takeaway
landfall settles fared daly tarant fuji ocd glitches enchantment calculates hua leapt hypothesized gustav undercut
lyons dhcp retirees insidious finalists aure accuser wastes lori constituencies supper misplaced managerial exce cli
nts alc preserves tsarnaev tripled hanna approves lutheran robberies gravy unveil hutchinson tsukuyomi fugitive
accrued chicks stopp blockers commenters mayoral antennas revamped entrances tenets omg donkey afb animate
inconsistency ape pacs actu hsbc payoff deities censored clojure confounding reckon spotting signifies propel festive
pledging berman rebellious overshadowed infiltrated scalable newfoundland meadow partitions hairy perpetuate nutshell
hobbit curses quieter fueling capsules childbirth malls inept spectator culminating siren sprang mft chung pian feces
banished heinous amir notebooks foundational marvelous withdrawals dhabi contagious pronouns morphine kosher fused
aether tabloid repro berserker dramas uri pastors acrylic majorities fielding alchemy romeo lavrov impractical playboy
swaps theo illustrating dismantled guth triumphant encompass bookmark predicate whence nonprofits diabetic heartfelt
interacts bombardment lowry blooming molten toured coefficients trayvon populous tinder contestant morse grassley
clicker expr sincerity elicit tacos postwar insofar midterm sammy usl fisa alexandra signify obfusc aggro renault
goofy briefings derogatory forging koran bucs palate siph marginally flirt goaltender forbids clerks robbins premiered
magnification rouse preclude pulitzer kodi lena refinery endowed counselors dolphin mith armoured vor sharif frazier
jams bandits presbyterian seminars issuer chaired marrow primordial limitless undrafted cohesion necks footballer
detectable csv unde shone budding kemp thwarted ingenious fostering ingram accelerator sunscreen tuberculosis spectre
substitutes inco afgh diligently afar hms fireplace omni shib headsets diffusion darkened sleeps xer setups parsed
mammoth fitzpatrick emil benny hearty conson plummeted pests referrals lionel underdog slater amar timid piety dek
surging desks spokane anfield warships cobra arming mckenzie ferdinand boone caravan dill bundesliga healer negate
critiques outsourcing upbeat hangar cruising niagara subtitles squared bookstore revolutionaries carlton despise carts
honorary triangles reprinted graceful mongolia disruptions boh drains consulate bends fulton renal inaction photons
bruised nests libre daryl freezes cumbers starg legions handwriting grun cah moth msm motel bild prope vera barth
lashed zamb staples corker continuum deems repressive baffled crave entrepreneurship directorate vines ascended dogged
unimaginable relativity assassins dissatisfied conduit rican scares protracted kristen scrib neh twenties predicament
handcuffs fruitful ludwig attest breaker biologically renovations henri unilaterally sidd cumbersome javier trendy
rotting scraps facets veronica sana rih radial wildfire cato waitress chops bluntly patrolling scathing deteriorated
depictions authenticated promulg rehabilit sli glacier vomit fermented khalid graded magicka ichigo shrew legalizing
allotted archdemon oily inducing amygdala admins schematic moan cameroon tink butterflies goff workspace corona cantor
padded zheng estranged dunham smokes entitle centerpiece thereto nou pov arcs obligatory sven albania hardships autos
apes intoxication yelp briggs spawns wiggins showcased resorted whipping imitate digestion usps yea regretted broccoli
postings accumulating mayors anecdotes botched constantine devise pudding evoke detox mccartney metast krypt tending
varg foliage mentors aires minimalist ingested trojan qian eroded blurry buffet fnatic crusher ventured aero thinly
arra jacqu theorem smartest kron decap adjunct redacted prehistoric explanatory uttar manny universes sensit kung
paced recomb faul pooled bulldo michaels wrecked portrays guesses lapd consequential transgress oaks trivia grasping
practicable hoop unintentionally ignite colourful ellie manpower emoji sophistication underscore practise blob
automobiles parting lank remembrance eased covari sind dissemination moose clapper invis worsened legislator rowe
dealership investigates cascade bidder presiding ding contradicted shuts sinful charisma totality restitution optimus
dah clueless nutrit landowners flushed broaden println proto wikimedia palo storylines evangelicals darrell rotor begg
blumenthal weaving downwards esoteric furiously foreigner hound ung calming tcu upscale sta colossus chloride zac
brookings underside vape memos stabilized techno anew collegiate pyro frontline ammonia recep byrd appellant olds
slurs buckle alienation aberdeen overriding despised bst hallmark stemmed principals cheesy settextcolor cohn fridays
clipping rye berth presided vets cloves mccull illiter resistor suffolk denouncing ryzen souven caregivers scarlett
trough taxis tabletop hitherto disinformation complicate palpable ausp showcases retrieval refute inquired negativity
conserve afterlife presupp gillespie perpend smy spilling hypers klux flattened kund inscribed facult unprepared
satisfies pulmonary infiltration externally congratulations airliner flung snippets recursive mastering overtly encro
lancet abyssal sow squid narration naughty spartans shatter tacoma purposefully yok gerr itiner glock shielded pcr
redirected kham labou diapers cellar berks undone millionaire cords sequels lewd dmitry slaying yar complication erica
blm intermediary consolation siem fixme culminated conduc positional greets thinker ingenuity freshmen fedex dwindling
tmp sten sut neighbourhoods classmate leftists climates scythe hopped eck doomsday gasped moniker cfl uncanny
transports labrador railways appliance confederacy unbearable dorsal hypocritical georgian ambrose loch gubernatorial
xeon avenger juxtap chopping finch gohan lightsaber gpa herpes deserts situational textile cornwall contraceptives ake
wem bihar analogue takeoff majestic commuting gorilla alas acquaintances spiritually eyed ender translucent nighttime
kamp mata hors kins reeling clutter avert cheong pryor usaf garry exposition stockpile clothed rue treacherous frying
sph restraints embodies ges negotiators appalachian jenna passers shorten innumerable armory suitcase wasteful mccabe
oss indecent residences selfies barkley wcs cultivating ballard sdl nascent irresistible awfully equate anthropology
sylvia intestine innocuous metroid appraisal freddy docking jonah asbestos collagen hybrids invoice inequalities lucid
witty bruising licences mcgee jammed distinguishes yamaha hume beetle booths hhs feldman excavation philosophies
unforgettable verifying subordinates gabe dumps poignant mba heidi mages liberate circumcised mermaid matth wichita
storefront adin explorers jou pineapple amalg ovarian haircut chilled styled dab ministerial sulph bohem educator
eleanor qui heaviest grasped crooked predetermined maniac breaths lauderdale hobbies leaping kittens suzanne halting
swallowing eighteenth particulars benevolent rundown valerie civilisation schn peanuts flavored roared cutoff ornament
architectures wilde crc provoking rationality justifies dispel envis doodle xiang detractors conducive transmissions
alluded obe dope goldstein wavelengths attentive accol crawled flourished zup olivier widen wig misconceptions
venerable klingon payday veiled everlasting cree hating grinning geographically weeping impecc bloated fein persever
pitfalls predominant farmland qiao bahamas inflicting homebrew undertook curly harding tempered harrowing frankenstein
predictably backfield genomic boutique batted afloat olympia endif winters scattering airflow byzantine betsy nug
optimizing ecstatic clout ist dac subscribed rehearsal amps shang sprinkle assailant coinbase retina nuns jug svg
bikini restores ashore approvals cortana signalling rebuke flares downtime stagnation grunt assures pla intraven
manziel slams cultured creditor chattanooga cloaked ftp stella cheaply galileo suites deliberations wynne akron
honoured edged ezek rtx migrating shorthand crotch calves frie strikers repentance arteries cryptography sabres
intertwined docks allele opacity ely nipple handwritten chamberlain laos trillions descendant ceilings nont
miscarriage rigs ministries elaborated delusional blackout subdiv linkage chronological resettlement pastoral fritz
bellig semblance curtail clinch pursuits flips coupons cloning quartz spears pious depreciation pinnacle wyr seeker
unfolds marse extravagant speedway craigslist upholding bloodstream limbo wildcats markus exhibiting habitual
delinquent burner contemporaries gimmick nozzle wak staten kuh invincible burnett pebble marino wasteland rite
panasonic middles horton curing adjourn fearsome propell conflicted insurgent coales southwestern dissu boxed brune
gardening engel purified placeholder ect faw eliot caul aft cadillac adjusts friedrich blizz aol mammal kev maurit
damien stereotypical attic cyborg awarding papua xander somerset catchy certify tides curator gmos carmen wipes
summarizes whistleblowers crochet repet karachi igor zed keane retreating dickens arenas curv chores elise mammalian
sanskrit anc learners glamorous furthe narrated disorderly roku understatement saur rodrigo asap rejoice electrode
worshipped idi popup deft buenos bangalore kenobi normative goblins cafes unclassified sclerosis sonny evs psi widest
tus looms justifying granger flourishing rave cooke arte miscellaneous clancy valiant succinct quickest spitting
snowball predis baxter chaff outage nesting notoriety fatig hugging bothers panzer chandra volts feeble hess
manufactures subsections krugman alps sequest ultron tinker mismatch morphology sixers gsl fortnight tanker plush
attendants tik greenwich yon vacated uptick meridian renovated kubrick lousy izzy ajax adapters petraeus affirmation
stor constantinople ponies lighthouse adherents brees plaster pvc dearly shaming subreddits pigeon pessimistic
apologised gloomy lyme tome deepen theorist highlands interfered formulate vaccinations banter outfielder narrowing
cst proclaiming posit registrar pilgrim prett lifeless orcs kindred millennial persia granddaughter brooke ada pickups
wilkinson expel kislyak jargon polarized rebutt apprehension kessler loll ghetto oscars moe reimb aggregation
airstrike deflation herrera advisable workaround typo alum jamal captives lieberman alcoholism recite gaping baskets
gou corrective filament deepening buggy tenancy mubarak tuple droid forfeit rasmussen kimmel meticulously apopt
mindless digs ebook blinding kelvin dover antioch collide sleeper jarvis maw antiquity adinida abuser assorted gideon
bustling rahman waiter presets osh ghc reptiles garr chak hashes failings folklore abl cena macarthur periphery
reckoned cet reservoirs dives vividly bellev eclectic asuka bystanders goodwin criminally nanop obi weir parentheses
outnumbered counterproductive tobias synaptic hiber debunked exalted pixie thrott britann madagascar billboards rpgs
doesnt greenberg sling emptied pixar dharma endot babys ridden beetles illuminating fictitious molded xiaomi delim
organising hoops bei fuckin decad unbiased smuggled kios inquisitor snowy scraping burgess lys cassandra pasture
scotch igf hysterical browne mobilization spearheaded embroiled conjecture paperback recovers shogun pediatrics sweeps
headlights concoct unmarked richness dissertation seasoning nid tmz catholicism disembark nero townsend mesmer
fireball frenchman augusta sled reused gunshots barbie cannabinoids kinder rejuven rupture breaching paleo ames
aborted felon causation prepaid pitted shelley russo willfully canaver arpaio wob fateful spirited hegemony boycot
enrique timelines sahara quincy costco motivating chong pedigree tasmania prelude chau spiegel philips kafka upheaval
sentimental akira electing commenter nebula nadu enshr clyde signage deline phosphate vall bethlehem tantal autoimmune
defences tranquil ploy flavours weston volvo microphones headlined primed hoard shad triangular capit ancients lash
convol pubs assigns bowen contaminants robbers hotline guardiola kaufman dresden alpine fmt sard unequivocally sweeney
pancakes oats sourcing sizing moderates chocobo zan exhilar snug despicable sarcastic latex tamp sao reverend
chinatown gaba canaan governs endeavour worsen scanners deviations compton endogenous emulation aph bould borderlands
wto restricts mosaic melodies disson broom nerds mete crept girlfriends ushered baz insomnia gestation clockwork bakr
thirsty faculties nuance darius preferential starve gong unaccompanied commando vaughn hopping vie caveats robbing
mitigating aptly tyrant midday gilmore decker phenotype plex chic residues confederation lyr perpendicular
synchronized refreshed adore pies rhp unwelcome kenyan pats aliases garfield campaigner advancements okinawa starved
sizeable mrna suspensions teaspoons coercive masonic latt braces nyt kats celest coulter wilmington vending phi
yellowstone shampoo superhuman ridiculed holiest interns hone paragu dangling revocation outings inaccur outlandish
anus unregulated succumbed cuff substr coffers automakers xue daytona jarring fumes disbanded strikingly spores lyndon
orally tumultuous displeasure cones appease tripoli aless poked originals proverbial postpone misty staffed diligent
ponds mmol clenched corsair caricature schro cellul texted retracted upkeep workplaces amplify multic convoluted snail
saline insurrection petr navajo rudimentary laksh transformer goddard coincides bok shotguns proletarian slander
embell apologizing mulcair gibraltar allot whine issa faust barron victimized nurturing flavorful directional clasp
surges canoe premiership defied tripod gasp entangled zeit rusty havens vaughan stricken delusions haf gratification
enticing oled totem gators impedance cary dred concurrently superpower xan dickinson pree rollins denomination lana
inciting suspending mountainous luthor schwarzenegger muller devi longh refinement waterways diner initials paranormal
swanson esther esk aly irrad buckingham refill differentiated chirop atkins excise cabal howell resize budgetary stras
apiece precincts skyline devonline deform counteract lange nodding populism counselling undeniably railing horowitz
simone bungie sweaty banquet inventive astronomer stamford rusher centrist subclass disav defund nanto pacif numbering
laughable meticulous congratulated birch swayed semifinals humankind voicing thug pornographic moaning grievance
confessions relegation riddled lowell hyder salads industrialized hussain chennai appointing cullen pores biochemical
cowardly helsinki ethiopian biotech intensify fdr instantaneous paving landfill dads incendiary livingston hilbert
clive chimpanzees aadhaar achievable intangible ballet bailed turbulence occupant statically onlook dehydration
acquies rez upton incomprehensible backdoor rhino maths heresy roche lydia pancreat solicitation circadian foray
cryptic homs quarry jericho resists snapshots bestselling antic sutherland parm immobil nifty fentanyl darts sheridan
stances sorcery perjury nikola fiance jordanian humanities tanaka consultancy zub remission confid improvis
unwillingness portfolios claimants indemn evaluates bedrock oprah manipulative willful relapse extant poppy knack
insulated untold converge refuel distortions ravaged mechanically reilly becky rake melancholy illustrious dartmouth
razer pageant wiser chemist plutonium tirelessly infertility trident showtime uncontrolled innovate tosh swast rink
cardio iro vantage vans propagate methodological triglycer ingrained aac decisively boosters desserts testifying
scully lockdown scher whitman ramsay hikers hyundai conscientious clerics siberian relayed cbi welding shal samson
tumble subcontract shinra terminating leakage midlands caucasus albion registrations comrade clipboard discouraging
oops empath donn pax bayer footprints chilean clubhouse magnum encamp watered calais complexion sects renters
infographic locality flora populate ong subsistence auctions mcauliffe manifold calibrated caliphate condone piling
embody crimean vying principled quirks fta frieza crib herod timers macintosh glide smelling unsu condos bicycl
juggling kardashian balkans nutritious integrates adjoining whiff bilingual touting infall nikol regulars pseudonym
exhibitions reverber reciprocal itching phar emitting mlg birthplace taunt luffy amit circled deforestation overtake
lucia accompanies nyu reassured sporadic medial cannabinoid barbaric epis unsolved acknowledgment kitchens pegasus psu
photon clair diaper jem jeanne pelicans instructional discriminating tran cornel tyre aspiration bridgewater coco
detach physique complicity interrupts utilitarian spaghetti porous esteemed inciner ioc espresso mathematician
overheard tud tec quizz flattering attaches acs trinidad foothold uncharted julio centauri clutching gutierrez
teleportation reversible liberating asphalt wildfires technologically emits irregularities cherish stink rost coughing
mccann renegoti inquest swordsman exerted perilous obscurity assassinate rescuing harrington bord afghans augustus jog
viewership additives maximizing rove louie streaks tert colonialism burying dprk worrisome vocational sails
correctional familial episcopal vetted crammed percussion oranges roundup zionism rao unintentional glutamate mckenna
leaflets functionally caloric shenan repaid bashing collaborations unaccount teamwork piping minced diam mascara
sucker peck perv nish aromatic asic quadro lockout seeded snag grounding reliever frivolous microbiome schl ples
bleach irwin eaton multiplication coerced exorc staggered inertia classy transporter matured hijab biome extermination
tues takeru audrey aden narcissistic baird connie whispering hatt disinfect deducted partake downgrade democratically
limestone exempted fledgling virginity frankie restrooms objectionable rahul postage communicates addon slumped jpeg
icar wolfgang unconsciously sass flowering draper manure disingen lei inhibited headquartered enigmatic redress
rattled diction tba fascists coasts petersen bezos mistrust grate vowel unmatched bordering contiguous distraught
anatomical resusc abiding vacancies hypothal werner djs witchcraft acupuncture psp mpg jinn jarrett pyth juveniles
heroism doubtless aki bitters compulsion kathryn millionaires intrinsically bolstered tutor rudolph kimberly
indignation fracturing vacations booted soar glances creatively solicitor superflu bombshell brokerage raiding angled
haitian unwittingly tallied biomedical euphem brainstorm modesty ipads ezekiel powerfully eeg fisherman meshes etched
toppled valhalla recomp derailed dehuman brittany exclaim pegged astroph rigging fixation catapult bolshevik loudspe
almonds unbeaten rosters ellipt harriet commodore melts ratification multiplying interoper ascert scorpion portsmouth
mta quarantine slideshow centimeters synopsis spate nominating melvin throb generational unlawfully eyeing brunt
interstellar clitor croatian eucl mutated disapprove hdl squats levers transact kinect kuala cyp shattering arsenic
angelo khe analges tactile prophes diced incrim dips crucifix shanahan simulac recycle bombay plaus mace intruder
sneaky sie cns emancipation playthrough gauntlet unbelievably stitching shenanigans vitri individuality barking
slapping disgruntled angola thurs captcha angst pog adidas joyful whining phosphorus attrition timberwolves jah wad
xie zipper relat cropped raged lumpur guerrero offsets mortals dismissive throats chipset chilly stoked fiasco inoc
fiorina leukemia eluc announcer lithuan armageddon ruk pepp atkinson vanishing redundancy prophetic habitable faintly
flanked spurious zah shading motivational santana excruciating miko leopard baths demoral unification priceless
gelatin emanating allaah outburst eras xvi spi lazarus rebate creeps kira amos corvette pesky challengers ukrainians
forsaken entrants embattled defunct poisons traveller kern ransomware amtrak cradle antioxidants nasl salient
allocations mashed pounded fanbase casc analytic summoner adc vanquished crabs transistor koen annexed mgm faked
hindered itv inappropriately trespass paws negotiator christensen dianne elegance vigilance castles holo emphatically
titus richie animosity uriel psychiatrists vij abby kwh incite weasley farn maize interacted transitioned parasitic
harmonic decaying baseless transpired abundantly treadmill jav sshd frontman jakarta midrange perched overboard pwr
carth deterrence sill sinners opec nur unworthy strengthens slicing malnutrition filmmaking polk wetlands allowable
steered sicily mustache mids clipped circulate brittle wealthier overwrite overpowered gerrard acutely pim kus
moroccan vigilante bagg resided remnant emptiness outpatient leptin payton gleaming polo mormonism creatine anon
hatched xcom asheville mango orthodoxy unesco topple adoptive sagan glou helpers chronically huma accommodating
wrinkles dodged precon compressor kare evict warwick modernization bandwagon refuted netted naples genie fielded dere
parables nihil happiest floppy unison redmond fuelled eminem secretaries fia canaveral pomp detainee plantations towed
sheltered etiquette juno grimes soluble intolerable uninterrupted tooltip interrogated gunned tether crumble clustered
syl hasan dystopian joystick thib overcame minimized brenda torches rapport kcal curls bearer cynicism abras debugger
debtor kers exacerbate stacy branching salsa mishand konami anecdote agreeable nathaniel heisman inhibits hashing
solidly aspirin streetcar ucs judd flashbacks unhcr ooz curfew calmed participates nonsensical fullback metabolites
looted bcc vetoed stiffness lowly geh unforeseen anesthesia reconstructed tup asa inexplicable hardness acer woodland
metaphors wembley pavel rewriting perceptual unsurprisingly tagging litres bounces overdoses sheila scion mch bolted
dmca uniqueness epigen reckoning senegal pharmacies geral rabid weep behest jace whirlwind utopian kidnap livestream
subversive assailants sprinkled hau laced itch ported logger embryonic delegated centrally hereditary marriott
prohibitions entityitem unrem laureate denominations klaus insur fielder sparrow mondays lerner patronage contrasted
mania condemns ange composing pepe paddock heterogeneity ideologically fishes cursing rutherford amelia stunts bead
stocking hump nieto gopro parcels actresses ily striped mellon neutron flavoring responsiveness jindal hitchcock
webcam twain namesake unorthodox funer plos dia fiesta enclave homegrown conceptions reiterate meager installments
photoc cabrera rosenthal lansing invests ufos tragically concedes schr melanie hoy visitation idiosyncr fractions
foreskin poaching stimulates gork nemesis indra dmv inspecting grandma whedon shant purg teg clr partying mou
testimonies pressuring fid csi hereafter dissidents solitude lobe indis credential nirvana berkshire wills judah
embassies bottleneck bount typew alvin brim passively bounded criminality biomark dispatcher ultraviolet tata
chemically formulations annihilation argon morphed conquering thefts frontrunner royale shockingly abv composure
motorsport grids monteneg strutconnector massacres briefs flared claimant cures giveaways cringe kul aristocracy
ulster glared wilhelm radiator ghostbusters herds countering charred warheads iodine macy departures dyed quotations
gist christy antigen paternity ardu anchorage rik overloaded tammy nau waning rodent worcester dwellings bullish
retaliate migraine chevron marquee haas gddr willpower impossibility franks cleaners sorely flickering dunno dysph
mainline ptr wally bigfoot retrieving duplication relational quaint biscuits ado shudder antidote sauces reinvest
dispensary insepar toddlers gpio lackluster aback toolbar oust contemplation guaranteeing heist cannes collaborator
mobilized brood refin warranties babel swath caches antagonists hotly conspiring sheen jesuit giovanni buttocks
volleyball shrouded scoreboard ipm asses deregulation telegram canary kernels duff pon leica garmin orphans claudia
calendars leilan brunch hawking sensibilities kand reclaimed rappers gazing snipers reverted conglomerate harsher
desolate hitman amplification regress collider informants gazed numpy isinstance elif pandas dtype pytest getattr
parametrize kwargs callable datetime astype hasattr scalar startswith iterable dtypes arange ndarray utils noqa
enumerate attr idx pyspark classmethod whitespace functools freq timedelta pygments reshape pragma tuples filenames
zeros builtin pyarrow txt iloc staticmethod environ endswith stacklevel traceback lexers lexer categorical undef
subclasses versionadded asarray concat pathlib fallback filterwarnings stderr redistribute verbose ndim itertools
normalize cpan punctuation stdout setattr vars contextlib xfail dirname overrides decorator doctest scalars sqrt ints
dataframe intp mypy timezone isna elsif newline frozenset npt rstrip tolist isnan foreach globals groupby dataclasses
truncate overridden issubclass unpack vals dataclass croak indexing subprocess threading inplace encodings mimetypes
onnx basename formatter importorskip transpose codecs separator concatenate multiline hashable importlib pickle
setdefault tslibs cols splitlines docstring exporter builtins bygroups contextmanager rng iterate tempfile argv
appended dti readline deprecation fillna attrs indexer dropna rst refs tzinfo bytearray setter reindex verbosity
duplicates fileno maxsize sprintf ceil tensor textwrap recursively stdin lineno globs streamreader streamwriter usr
abspath incrementaldecoder incrementalencoder ctx unittest versionchanged dedent truncated getvalue ravel ufunc
argparse cpython getregentry pytestmark serialize testmod recursion lstrip datetimes flatten itemsize nullable skipif
unlink divmod shutil delimiter errno literals nonzero preproc coerce klass operand duplicated linalg serialized urllib
cumsum decoded internals optionflags writable dicts isfile memoryview abcd newlines gzip lowercase parsers mkdir
onnxruntime chdir defaultdict italic mllib specifier sublicense ellipsis retry skipna subroutine linspace monotonic
protobuf xor inherits isdir unset namedtuple abstractmethod booleans hostname metaclass dictionaries subtype dateutil
iinfo randint strftime tseries weakref applymarker dims editable appending cwd kwds initializer timestamps opts
timezones uuid cython indentation invert parses ctypes nbytes quantile charset fname localhost microseconds scipy
separators formatters accessor argmax prepend pydantic errstate resolver serialization interpolation pypa pyright
stdlib argsort constructors ddof deque isin notna pytz qux regexp validator writeable computes instantiate isdigit
subclassing indexers instantiated kwarg posix backslash mutable nans specifiers unshift encoder eof filehandle recurse
rsplit unrecognized untyped wantarray exe zlib chunked makefile normalization prefixes setitem cmp idlelib microsecond
monkeypatch overwritten rfind underline dirs nanoseconds simplefilter tanh tobytes keepdims malformed normpath
readonly parquet prefixed searchsorted zipfile pylint singleton splitext xbb annotated bpo concatenation cumprod
deepcopy mappings rmtree rpartition bsd decimals deterministic findall matplotlib operands renderable splice toml
unwrap argmin buffered catfile finfo gencodec isfinite longdouble ndarrays pickling wrappers xff chmod chomp exodist
granum mixin parametrized pkg popen complexfloating delimited listdir nulls optparse tkinter tokenizer uppercase
concatenated cosh cuda getpid nanosecond nargs outfile sinh abcde binmode datetimelike ffill foobar iterating nlevels
putmask sysconfig xab byteorder descriptors diag equiv mismatched mutate setuptools timedeltas unary datatype
distutils getcwd readthedocs checker isinf issuecomment netloc perldoc vcs accessors chunksize curdir defs ietf nrows
ordinal serializer skips symlink toplevel xac callers covariant encodes fortran getenv issubdtype pathname rtol
substring todo urlparse bools callbacks finalize localize matmul serializers symmetric disallow endian finditer fspath
interpolate namespaces parallelize unpacked atan buffering classname disallowed footer fractional jvm lexical
multiprocessing pickled polynomial roundtrip vendored verbatim acos allclose casted converters lst mtime pathsep
printable subdirectory tokenize unconditionally zstd disables expanduser flatbuffers floordiv getitem hashlib
hexadecimal hexdigest lazily lookups magenta modifies normcase randn resample retries rhs rindex signedinteger
subheading subroutines suffixes tensors ufuncs upcast vstack xref asanyarray asin bfill corr cygwin docstrings
fullmatch isabs jupyter makedirs metavar multiarray pypi recv swapaxes xad xdf fbs filepath fullname instantiation
localtime optimizer packer permutation pyproject rdd rtype stringify typedef virtualenv filehandles frac fromkeys
hashref indented invariant isnull midx newaxis nth perls quantize subtraction xfc clongdouble delimiters isspace
joinpath matrices pprint tdi typecodes validators xaa atol backfill grouper iff inexact quantized redo seekable
uninitialized xdc bitwise bootstrap idna noop propagated readlines realpath submodule truediv xae xea xeb yaml
callables initializes interp introspection mapper merchantability numba nunique recarray subok teardown tempdir
unordered vectorized xbf xed xef descr elem iterables iterators ljust nonlocal octal segfault serializable subgraph
tmpdir xbd commas diagnostics downcast fcntl frombuffer heuristic highlighter initializing keyed mkdtemp partitioning
pwd pypy quantization reorder sburke symlinks uncompressed uoffset xfb xyz algos backslashes categoricals checkers
freqstr funcname isclass isscalar isupper lhs modulename multiindex overflows pickles redirects rewind structs
unhandled unmodified unsqueeze urlsplit xfa backends conjugate discarding divisor elementwise factorize histogram
hstack identically initializers inp modulo opset peps rmdir strptime superclass unhashable unquote xee asfreq asyncio
backtick cfg datapath droplevel enclosing epsilon executor fetched isatty islower mailto multipart ndmin overwriting
parenthesis pydata redistributions returncode scoped transposed typename udf validates xbc xcd zoneinfo deprecate
getter htest infile intc modname prepended prune retval ttype unpacking unstack urlopen atexit bufsize cpp cummax
decodes deserialize endpoints gmtime inheriting isalnum lzma pyplot redefine removeprefix reso rjust subdirectories
submodules timeouts truncating unicodedata validating wildcard amax bgcolor blocksize cased coroutine ctype cummin
dumper embedding fetching isalpha mainloop newbyteorder plt renaming setflags settimeout unpickled unreachable xaf
appends contrib denominator encapsulates extern fft fmod hyphens idxmax islice lexsort linesep mmap multidimensional
refactor retrieves sdist unbounded uniques venv abbreviation deflate estimator expandtabs fastpath fget fnmatch gcd
invalidate lstat maintainer mergesort ngroups objs pobox psf readlink stackoverflow strs supertype terminates
tracebacks verifies xda yml acosh alphanumeric arccos arcsin asinh atanh autoflush backport bytestring colons conftest
connectionpool cperl defaulting doctests downcasting emscripten existent flushing htm idxmin instantiating invokes
longlong merges reproducing stateful subtypes truncation uname unpickling whitespaces whl writelines xcb xdb zfill
aliased annotate arctan binomial cdouble datatypes decompress decorators elseif getline getopt hookimpl libs linker
regexes resets schemas separable xce xcf zstandard abfnrtv arctanh ascontiguousarray cartesian catdir cookiejar ditto
dta endianness evaluator fabs fromstring groupdict ipc isidentifier iterated keepends linecache locs midpoint
millisecond pyc resetting skiprows softmax sorter stubs subclassed surrogateescape tgt tty unregister usecols utime
xba xca accesses autouse conspicuously dayofweek deps einsum frontend funcs grp isnumeric jit jython listlike maxsplit
mutating namelist omitting perlfunc reindexing renderables representable sdf subtest umath urljoin usefixtures xcc
arrayref configuring dataframes hdp httplib indents libsvm logistic memoize metacpan nonempty normalizes nullcontext
pairwise permutations ptp syswrite tarfile umask unambiguous uncompress unimport xec ansi chaining cleanly cmdoptions
coalesce conforms csingle delattr deletes deserialized devnull discards distro filespec flaky getpath infringed
isoformat losslessly masking mime mkstemp modf nanos natively numerator numerictypes overlaps overloading partitioned
platformdirs prereleases reraise rightmost serializing solaris subarray synonym unbound unsignedinteger widths xbe
abcdef addendum authorship bisect blanks clustering cnt codepoint dashes ewm fromfile fsdecode gaussian getsockname
gid guido iat infers ini invocations irrevocable isdisjoint itemgetter monotonically mpl nansum ncols normalizing
pager patching popleft predefined psutil pytorch pyx quantizer radd readinto reqs rollback schwern sendall setsockopt
sphinx sysread tabsize typecode typeof ufffe unquoted arccosh arcsinh argparsing arraylike asof autoload byteswap
cachecontrol checksum coerces completeness corrwith cyclic flist frexp getrefcount gettz hasnans hyphen idempotent
importable isdecimal isfunction islink leftmost licensor marquess mgr mimics nanmax nanmin ndtype nogil nonnegative
parametrization paren performant polyfit predicates profiler radians redistributing reordered rsub spinner styler
stylesheet unwrapped ushort weighting addoption alphabetically appender argtypes asdict astimezone authenticate
completions complies configs configurable counterclaim decoders dll dunder fileobj flushes forall getcodec gunzip
homogeneous ifdef indemnify indemnity inds inferring iterates lemburg licensable logits mbc meson moveaxis multiples
nbsp nopython overloads overwrites popitem preamble preprocess primitives pytables randal restype rfloordiv segfaults
slashes splitpath subplots superset swapcase synchronize affix alphabetical alternately backspace bigint binascii
bincount boilerplate bytecode certifi coef conforming dieter dups excinfo fstat generics gracefully incremented
isascii istitle kurtosis lcm maxlen mro octets parens pearcey perky pertain pmqs polyval preparer psdf quadratic
quantiles querying quicksort quotemeta reachable readdir rmod rtruediv selectors semicolon shik signbit splitdrive
stoppage transparently ulong unsorted utcoffset xdd abbreviated aggregated asm basestring bitmap breakpoint ccc
chardet collate compilers computations concatenating constrain contributory convolve corrcoef dayofyear deduplicate
dwheeler encoders fromiter fromtimestamp getc getini gettext hashbang heuristics infix insensitively ipaddress isnat
legendre lookahead multinomial normalizer notnull numerically opcode opendir opname parrot pem percentiles
pluginmanager poisson pragmas quotechar rcond reprlib rint rmul rpow scol semaphore stacktrace supersede syscall taint
tcl timegm timeseries triples ttk tzdata ulonglong unclosed unescaped unterminated unzip vectorize waitpid weibull
aborting appropriateness argpartition asfortranarray backslashreplace bbb capitalized chebyshev christiansen cmdline
coercing copysign copyto covariance ctime datetimetz decompression decorate dts elaborations equivalence getsize
hukkinen inflate inout insertions ireq laguerre ldexp lexicographically lowercased nditer nextafter nodeid nout
opensource porters purelib quotient recompute redirection relpath resolvers shebang stopwords stringified taneli
tzlocal unbuffered varargs varname wasm wildcards xfd xfe xlsx aliasing argname attrgetter autogenerated bootstrapping
calcsize chown compiles configparser continuations coords dct emulates errmsg extraneous ffffff fmax fmin fromnumeric
fsspec gensym getfixturevalue getgroup getpwuid getresponse hardcoded inlined interpolated iskeyword iterdir libc
loadable lstsq malloc nanmean nanops numexpr nums pardir pct posixpath preprocessor qualname refactoring removesuffix
rossum simplifies storable strlen subdir subname subtracting tensordot tgz tostring truthy tryfirst tzstr ubyte
uninstalled unusable xde abbreviations aggregating appname arrs blk classmethods coderef conceptually dagolden devel
dfs dimensionality durations etree exprs fillchar fontsize freqs frompyfunc getdoc getoption heredoc hermite indx
interprets introspect inversion ipython isort iteratively levelname libindex libperl mantissa markdown memmap
messagebox namedtuples ndindex noitalic octet ohlc pyshell redefined reshaping retrying shlex slurp sourcecode speedup
splitdir stata stddev substitutions subtests svd syntactically tofile traversal traversing tzname unaltered underflow
upcasting urlunparse yanked aggregations aligns alphabetic asmatrix batched blib broadcasted bypassed casefold cbrt
closedir coroutines datasource decrement degenerate denoting divisible entrypoint enums executables fdopen filesystems
finalization finalizer fredrik fromarrays gelu gemm getfield glibc hashed ifndef infos interleave iscomplex jira lbnd
lexically lineterminator loadtxt logspace micros mywarn outermost parameterized pluggy polyadd polyutils portability
pyi rdivmod refcount scheduler scl scopes scrollbar setenv signum spearman strided stringification subdirs surrogates
svn swaplevel tabular tokenizers truncates tzaware uintc unaligned accumulators aix argnames attrib bareword boxplot
chunking commandline deadlock deserialization dispatches editables enumeration erroneously figsize flatnonzero forking
gethostbyname getmembers getpeercert getpeername golang grained incompatibilities interactively isclose iscomplexobj
isocalendar looping manpage mgrid mkpath ndenumerate netrc nop ogrid parametric parsestr pdb platlib polysub precedes
pydoc pyopenssl pyw quux redirecting reshaped resolvelib retried samefile slowest subsets syntactic tracer trimcoef
triu typeshed urlunsplit vms xaxis xdist xmlns zeroes addini auxfuncs backtracking bbbbbb beep bitmask borderwidth
capi collation cosine csc ctypeslib cyrillic datatracker dbm decomposition deltas dirpath dqs dstack eigvals
escapechar executors extractall factorial factorization ffi filetypes fromlist fsencode getpwnam heterogeneous infs
issuperset iterrows linewidth localns lundh macosx makemaker maketrans meshgrid myprint nanmedian nix nlargest
parallelism pearu permissive pformat placeholders polynomials precede preload prepending prereqs pycon pylock
recursing reindexed reordering sctypes sendfile setters slc snappy sourceforge stmt storagelevel surrogatepass thingy
unixify unparsed untrusted urlencode urlencoded vdot weekmask yview accumulator arity asctime barthelemy benchmarking
cflags classifier clobber cloned codepoints colorize defaulted deprecations diagflat dtd duplex editwin equivalently
erf fftshift fileglob fillvalue fixup flipud forked fromfunction fromisoformat getaddrinfo getsizeof hashtable
hostnames huggingface isreal iteritems junkdrawer lambdas lenient libmissing linearly lint locales logarithm lvalue
lzip lzop maintainers micahel mismatches mktime nbar negated negation ngroup nobold nowrap nsmallest onerror openpyxl
ordinals padx pareto picklable piecewise pointwise polyder polyint polymul preloaded propagates propagating
readability refcounts renamer repartition repetitions reprs rowspan seterr setfield sharex sharey simplejson spinners
spline stdio subdtype subplot subprocesses substrings tilde toolchain toolkit toordinal trac truststore tunneling
tunnelling tzutc ufeff uncomment unpickle unreadable urandom versioning vonmises yscrollcommand zope adler aggfunc
argwhere asdf aspx assembler attribs bnot breakage brotli canonicalize canonpath colname colormap commutative
compactness conditionally contextvars ctor datum dayfirst denoted destructor diffs digests disambiguate discriminator
dists doublequote elt enforces entrypoints ephemeral errstr expandvars fallbacks fastparquet flatiter flatmap fliplr
fromhex geterr getlines groupings hamming hardcode heapsort histogramdd hsplit httpbin hypergeometric ilya innermost
interpolating ioctl issubset jpg lossy medians mixins mydie nanargmax nanstd numeral passwd pickler polydiv postgresql
precondition pyf queried rdf reftype renames rerun sajip secs serializes setstate shadowed sinc slen slobj srand
standardize stateless subarrays subnormal subscripts substituting tarball tbl terminalreporter theta timeit tokenized
tokensource tomllib tril typehints ucfirst udtf uintp unescape unparsable vecdot vinay winreg xlabel ymd zipped algo
altsep armin arrayprint assoc attrname backtrack barh bdfoy bidirectional broadcastable cacheable canonicalized cdf
chararray cholesky cookielib copyfile copyfileobj copyreg cvs derivation digitize dirichlet disallows eigenvalues
eigvalsh euclidean excepthook fieldnames filepost filterfalse finalizers foy frozensets fset gauss getfile gettimeout
globalns gumbel hadoop hanning heapq hiragana idiom incrementally incrementing infinities inheritable initialised ino
integrations invariants ismethod ismodule isneginf isposinf katakana lddlflags llama logaddexp materialize maxpower
methodcaller methodname milli musl nanargmin nanvar nomask normalizers opcodes oudkerk pasted permute pinv poolmanager
positionally postfix ppc printoptions pth radix readouterr readwriter refactored resampler restarting reusing rjbs
rootdir rootpath roperator rxor sess setlocale shuffled skewness solver sparsify ssc strerror stringescape stufft
summation superclasses suppresses sysopen tabulate taker tda ternary terse threadsafe timetuple timetz tmpl
tokenization troubleshooting truecolor trylast typemap typevars tzoffset unbind unet unistring untie vae warnif
winerror workarounds writerow yaxis yyyy zipf aabbca aggregator agnostic alist appendleft bartlett blackman bmat
bookkeeping bugtracker busdaycalendar byref categorize catpath cde certfile cleandoc completer compressing cpantesters
cudart currentframe dereference disjoint dtyp dtyped erfc extractfile filetype flattens getbuffer getfullargspec
getsockopt getuid geturl grpc hashrefs highlightthickness importer interoperability invalidated isetitem iterative
keyfile laddr lgpl lifecycle logseries maketext matcher maxima mintypecode modulus multipath nanprod ndigits ntp
ntypes osname outmess overline overridable pathnames perlvar perms pickleable pidx pkgutil plaintext plist polygon
prerequisites pretrained pruned pruning psser qkv qname randomize reentrant relu reproducible reraised resampled
resampling residuals roundoff runpy runtest segmentation semantically shrinker shrinks sigmoid significand slicer
smoothing socketpair sqs subcommands synonyms tagname templating temppath tensorrt tmpfile toc tpl tst typemaps tzfile
unblessed unify unmapped unpersist unpivot unsatisfiable unscaled unstacked unwrapping uptodate userid vocab vsplit
warmup xhtml xrot zeroth aaaa abcdefg abcdefghij abstracts adriano approximated archlibexp archname autocomplete
backports barewords bignum breakpoints calibrate caltech cardinality colnames colorizer colspan comps copyleft coro
crackfortran cumcount daysinmonth ddd decodable denom deprecating dialogs difflib dsplit duplicating eigh elems eol
euler exitcode expat exponentiation fds ferreira fff fftfreq filelist filesize fromordinal fromutc ftype gailly gbarr
genfromtxt getdefaultencoding getheaders getint getlocale getstate giampaolo groupers hexbin ifft indirection inet
initialise instanceof isrealobj isstring iters jdf libalgos liblist libnet libpath linefeed lognormal longmess
lossless loup lxml madler mallen mangled matrixlib memoized minimizes minp mismatching mktemp mrecords msgpack msvcrt
nagle netbsd nocover optimisation pady paging perllibs pipermail plen pooling postprocess postscript preprocessing
prerelease pythons pythonw pytrace raddr recur redefinition reduceat reinstall remap restructuredtext ridx rodola
saferepr savez scandir scm seealso setbufsize sgn shadowing shl showerror showwarning skipfooter soundex steffen
strictness subgraphs termcap tester tooling traversed trimming tripping tznaive unblock unbox underlined unimplemented
uniq unstructured usages varnames versioncontrol vnd wakeup weekofyear wesm wget writestr xlabelsize xlrd xls yday
ylabel ylabelsize zipimport zzz abi alltrue amt archs arial asbytes associative asynchronously atime autodie awaitable
backported backticks bitand bitor blksize botocore cafile capath ccflags cdef checkbutton checkpointed cloudpickle
cmds cnri codebase codeblock comparator concatenates concurrency conda configures confstr cpanratings crosstab crt
curr dask deactivate decompressed defers delegator dirnames disclaimers dispatching doctype dylib eig embeddings
encodable endfor endpos endwhile estimators eta exceptiongroup exclusions fallthrough faulthandler fileparse
flattening florian footnotes fopen fpath fromrecords fsync gaierror gca generatedb getbufsize geterrcall getgrgid
getgrnam groff gzipped hacky hexdigits iana ifftshift iget ignorable indexable internationalized iota isarray isdst
iterkeys jolie knuth kwlist laplace ldflags lexsorted linenumber loaders locator longitude lorem lshift marchant
matlab mday millis msgs mtrand ndims nobs numerics obsoletes openbsd outputting packbits parameterize parenthesized
perlbug perlop perlunicode philox pinning piped pkgconfig pluggable polyline populates pxd pxi pyodide randomness
rayleigh recurses refaddr reitz releaselevel repeatable rescale reuses rgba rmax rmin rnd rollaxis rspark sanitize
scoping sequentially setblocking seterrcall setpos setuid shapesize shellwords signes simpledialog smueller sometrue
sortable sortlevel spellings sqlite stdev strtobool stylize subparts subtracted subtree suffixed syntaxes syscalls
takewhile tdqs tearoff tels termios testcase titlecase tokenizing topmost topological turtledemo unbalanced unk
unneeded unorderable unpackbits unregistered updir vararg xdg xfailed xmlrpc yearfirst zakharevich abbrev adamk
addfile adjoin alg andrey annotationlib appauthor appdirs basenames bbcode bitbucket blockwise bround buffersize bxor
cancelling capsys caret castable cba cffi cget charmap chisquare cluck cmap cntrl colorsys compresses conditionals
constrains cookbook cpl croaks curcode cxx decompressobj decremented deduced deduplicated defpath deletions
deserializes dialects disallowing distlib distros dlsyms dotless dropout ecl encapsulation ensurepip epoll extensible
fetches fprintf fullpath fusions geomspace getencoding getmask getmaskarray getpass getrandbits getrecursionlimit
gettempdir getters gotchas grayscale gufunc halflife hangul hdrs headings heaviside hmac httpserver iaxis ideographs
ihook ijk incompatibility incr indenting installable interpreters ipsum isfortran isnative isprintable iub jarkko
kqueue lilypond linenos linestart llvm matvec mbcs miniperl mips mocks monkeypatching multicolumn multiplicative
multiplicity musllinux mutex mysleep ndef netscape nntp nones nonstandard normalised notifies npyio numify oblique
observability odf ods omits oneof orderings orthogonal overlapped parseable pids pkl polyfromroots precisions prng
provisionally pser pycompile qcut quantifier quartiles randrange rawdata readme recfunctions recompile recomputed
regexps regularization relativedelta resizable resized restarts revisited rewrites rglob rigo rollforward rshift
runtimes rvals semaphores sine singletons slogdet smalltalk specialised statuses subarr sublist subpackage subversion
synchronously tangent teal tensorflow terminators testsetup testutils tiktoken timings tqdm tracemalloc transposing
trapz triplet tripped troff tsframe tslib uncompressing ungetc uninstallation unmasked unobserved untaint untested
upcasts upsample vandermonde vendoring wday werror whiskers windowing workbook writeheader wrt xlsm xlsxwriter
xmlcharrefreplace xmlrpclib xpath xxxx yrot abis absolutepath acklam activestate aggregates alabel allocator amet
ampersand annotating astuple autoclose autoloaded automagically autosummary batching bbox binop bitxor bloodgate
borland bugfix bypassing bzr cadata callspec calltip cancels capitalization centrum charsets chebfit circuiting
clashing closefd cmu coercible colorbar commonprefix complib consecutively constructions cpuinfo csh cudnn customizing
dagenais datagram dayofmonth decodebytes deduce deletechars deregister deselected differentiating distributes dlopen
dolor doubly dummies efgh emath encapsulate endheaders errmess errs exclamation exponents exts floatmode fnc fst fudge
funcargs generalization getdefaulttimeout gethostbyaddr gethostname getlimits getppid getprotobyname getservbyname
gettotalrefcount gids hardlink hasobject hdf hettinger hinting hookwrapper iadd idxs iki interspersed intuitively
inverts iscode itertuples itype jrdd kludge koenig kth layernorm lexicals libname lidx linenum linkname listbox
localizing localname lvalues mapfiles mapparms materializing mathematisch metacharacters methody mimetype minlength
minversion mname modal monokai monospace msdn multibyte multiclass multithreaded mutates nancumprod nancumsum nbits
ndiff neatvalue netcat nondeterministic nontrivial notations notest npvalues npy nrt nullability nulp oid openssl
optimise originates packlist parametrizing pari parr percolator perlpod perlsub permuted petrov pjacklam pollute
polymulx polyroots populating possessive postgres ppid prd prepends primes privlibexp prolog putheader putrequest
pythonware queued quirk quopri ragged rdiv readwrite reals rearrange recreated redhat restarted rfft rkey rlike rmse
rollup rop rtf runnable sampler savetxt scaler scrolled sctype sech semicolons sendto sentencepiece settable settrace
shorthands sigil skipinitialspace socktype somefile sqr srcdir srid startcol startrow stichting stime subcommand
subfields subitem subn subpath summaries summing superfluous sysseek tarzip thead ticker tname toctree tokentype
tolower tomli toterminal tpe traversable tsqs tstamp typeid tzawareness tzs ulabel unambiguously uncompresses unpinned
untabify untar unverified upcase upsampling urllist userinfo utcnow vbar vertices vmax vmin weekdays wintypes wolfram
xrange xticks abab abap abbreviating abcabc accumulations activations adipiscing allequal allocating allowlist
alphanumerics ambiguities andk apl applymap arrayterator asunicode atomically authenticators autoattribute backoff
backtrace badd baseclass basedir bbbb bdb bestrelpath bexp bidi bigfloat bigrat bottomrule boumans bytestrings
ccalendar cdl cdll cdot cext cfuncs changeset chebfromroots chebline chebroots checkpointing checksums cid cidx
classpath clientserver coeff cogroup colno colorized columnspan commonpath consectetur contig coth currentmodule
customarily cwi datediff datefmt datelike datetimeindex dbmopen debundled decompose dereferencing determinism
devanagari dft diffusers distroprefs divider dlext docstr downcase downgraded downto elit emulated emulating enclose
erlang errored exitstatus exportable exportselection eyrie fieldname finders firstresult formatdate freedesktop
fromregex frozendict fsf fstype ganssle gcf getargs getdata getinfo getpgrp getplugin getproxies getsource ghi gisle
gnuplot granularity hasnote hermefit hermefromroots hermeline hermeroots hermfit hermfromroots hermitian hermline
hermroots hietaniemi httpd ilike impurity indeterminate infty installers interleaved intervalsets introselect
isalignedstruct isbuiltin iscoroutine isdtype isroutine isup itr jitted jitter jsonl keymap khw kluyver ksh lagfit
lagfromroots lagline lagroots ldap legfit legfromroots legline legroots lexicographic lexicon lexing lexists
libgroupby lightblue listinfo lname logarithmic logn longrepr longs lookbehind lop lora lowercasing lpad ltrim lvals
lynx makefiles mangle maroon materialized maxunicode mcs messes midrule mimicking minidom mirroring mksymlists
mnemonic morsel mtu multithreading munging mutator nanall nanany nanpercentile nanquantile nargsort nattype nblocks
netmask newpath newshape nfoo nonexclusive normalise notin nroff ntuple objtype opa opinionated optimised optimizes
optname orchid outliers overflowed parallelized parameterization parsable partialmethod patchlevel payloads pencolor
penup perlmodlib perlpodspec perltie pjf pkgs platbase pmem pmod prereq programmatically protos proxying pthread pyd
pygmentize pyo pyrex pythonlabs pytimedelta quantizing randoms raster reassign recalculate reconstructing reducer
refcheck referent regen rehash reinit reloading reston reverses rewinddir rho rname roff rowvar rvalue rvalues
samestat saratoga scimath scputimes shm simplifying sio smartmatch smiley snd sockaddr socketserver sortkeys sout
speedups splitter spmatrix sre stallman starmap staticmethods strcmp strikethrough stringifies stringifying subquery
suffices sunos superscript syck syms sysconf takefocus tarinfo tbody tchrist temporaries tensorinv tensorsolve thrift
todir toprule toupper translators trapezoid typevar typos uids unblocked uncaught uncompression undeclared undoes
unformatted unidirectional unload unpickler unqualified unread unsatisfied unsquared untainted uuids valgrind vecmat
versioned vstring whatwg windll writeonly xlim xnull xsl xsubpp yerr ylim zeta zsh aaaaaa aabb abb abbc aborts acot
adheres affero aligning allbery alternation anno antlr apostrophe approximates apropos aquamarine aref argspec
argvalues asec asterisk astr autoclass autodetect avro awk axiom badregex bcd bdd bdec bfround binc binf bint bitness
blosc bmp bmul bnan bounding braced bracketed brainfuck bugzilla bzero callpkg canonname cddl centroid cfile
charbuffertype charnames checkcache chroot ciphers classed classifiers cldr clobbered clobbering cname cnf codename
coeffs collator colorizing columnconfigure combiner compileall complements compresslevel compressobj compressors
constr contiguity copytree cpy creso crlf crosshair cruft csch csrc cte cucumber darr dataflow debuglevel decls deco
decomposed decompressor deduplication defaultfmt deferring defmatrix deiconify delegating delimit deref determinant
diagonals dic dictappend differentiates disclaims displayhook distmeta distrostatus downgrading downsample dstoffset
dstream dupes eee empirically emptively encapsulated encodebytes endcase enumerates epsneg eqv errata etag
examplefiles expandany expecteds expiring extractor factored fclose fenwick fftn filetest filt fliers fobj forkserver
formline fpm frees fromroots ftruncate fullwidth funclist fwrite gcs geteuid getmtime getopts ghostwriter giorsux
globbing gpt gratis groupindex grps hadamard heappop hereunder hideturtle hilite hinthash holger howto hpux hsv ideg
ifftn imap indentwidth indice inencoding infringe infstr instantiates interceptor intervalindex intrinsics invalidates
irfft irfftn isabelle isasyncgenfunction isclosed isleap islnk islogical isnt issctype isset issym itervalues ivar
jaraco jhi joiner keybindings kwd kwilliams kwonlyargs lapack lasso lastline lbl lcfirst levenshtein lgamma libwww
lightgreen liners linestyle listlikes loadfile loggers longtable lsl mapdomain mappingproxy mathematically matlib
maxulp memset metaclasses misspelled modeline monic monthname monthrange moo mountpoint msgctl msgrcv msgsnd multicall
multiplexer multirow mutability mxml nand nanstr ncl ncu needlessly newargs nnz noexcept nok noreturn ntpath ntype
objc obtains ocaml octave onexc openai opengroup opsets orelse otypes owndata packard parametrizations pchip pcputimes
pctxsw pddl pendown perldbmfilter perlmain pitiful pivoted plotly pname podlators polluting polymorphic popenfile
posexplode postprocessing preconditions preexisting prefixing prefs prettier printables proj prologue pstats pty
punctuations punycode pylist pyvenv pyver qsize quantizes quinlan rands ranf rawlist rbrace readall recast recompiling
reconfigure recs redis reformat refreshes regenerated regressions reinitialize remotecall renderer reproduces resuming
rethrow retr retstep rewinding rfftfreq rfile ror rowconfigure rra rsuffix rtl rtrim runcall scikit scpustats
sdiskpart searchable semctl serif setgid setpgrp sftp shareable shmctl shortname showtraceback simd singledispatch
sitecustomize sla slashstartsregex smv snicstats sortedcontainers sortedness sortorder spacer sqlutils sra sslobj
sswap standardization standardml starttls subfolder subnormals subscriptable successively suitably suser svdvals svmem
sympy tailoring tbz tcgetattr tcsh terminfo testdata texinfo textview thresh tld tmap toggled tooltips transcode tups
tvos typestr ucase uchar udt ufffd uints unalignable unassigned unboxed unencoded unenforceable unetxl unfiltered
unintuitive univariate unlinking unmanageable unpickleable unprocessed unquoting unrecoverable unrolled unsound
untitled unverifiable uploads uppercased usedforsecurity usercode usernames usleep utctimetuple variadic vcmp vgt
wasxfail watchos weakrefs webbrowser webserver whatsnew whitelist wsdl xerr xlsb xmax xmin xpp xscrollcommand xstype
xview yticks yyy zebra zipimporter aaaaa aabc abbr abiflags accel accumulates ackup acme acoth actionscript adaptor
adb addfinalizer addinfourl admonition adopts aiter akima algol algorithmic alignments alignof alphabets alternates
amiga aname anom anycwd apostrophes appendable applyrules archlib arranges arxiv asech associating asymmetric
autocompletion autodetected autoindent autoloading backslashed barfile barycentric bazel bazfile bdir beige bengali
binning bisque blas blead blknos bne bolder bowtie bpi bpl brotlicffi brunei bstr bsub buflen bunce bzl cacert
callprotoargument callstatement calltips caplog capman capturemanager cauchy cccdlflags cfm cfs changelog chartreuse
chokes clamped classing clenshaw cmc codecontext coercions commondialog comparators complementing concatting condense
configurator confloat conformant confuses conint conlist conset consolidating consts contrarily contravariant
convolution coo cornsilk creativecommons cropping csharp cubicspline darcs darkgray darkgrey datepart dayname dbmclose
debuggers decryption defchararray deftype designating deterministically deviate deviates digamma digraph disassemble
disclaiming discoverable distdir downloader doy dqf dropwhile dtstr dynamicvariables eacute edgeitems efg eigenvalue
eigenvectors ellipse elsize empties endfunction ensurenl eos epilog etheridge excepting excl exitpriority expandable
expiry expressible facecolors factorized fadd fakefile fancier feedparser feh ffff fforce filedialog filemode
filetuple firebrick firstlineno fixturedef flakiness flamingo fma foofile fourier fread fseek ftell functor gainsboro
gbk geom geospatial getboolean getdomain getfslineno getgrent getheader getpagesize getpos getpriority
getprotobynumber getpwent getscreen getservbyport getsourcefile getsourcelines getvar getwindowsversion gfortran gini
gitlab gname gnore gobble goldenrod googleapis graphviz greedily groupname guilherme hardmask heappush hewlett hfft
hierarchies hippo honeydew hookspec hooo hyperlinks ibase idl iexp ignorecase ihfft imprecision initargs
initialisation inits injects inlining inode insertfilter installbin intercepts intranges invertible invocant iomenu
ior ipe ireqs isexternal isoptional isoweekday isprint issparse issubroutine issubsctype itemset itviews iufc iufcb
jetbrains jsp keepdim keybinding keyring khaki koala kolkata krogh kwalify lavender lbrace lcase lda ldict leftouter
levelno lexed lexicographical libjoin libpth licensees lightcyan lightgray lightgrey lineend liskov lkey lno lnum
loglog logy loopback looser lperl lsof lsuffix lzo maintype maldives mangling maniread mapreduce mapsto mathematica
maxexp maxlength maxvalue memoization menudefs mercurial metaspace migraphx minimally misaligned misbehaving
misrepresented moccasin modifiable modula mojo monty moveto mpa msgget multipage mutators myfunc mypyc myt narrows
nauru naxes ndbm ndpointer neq newmod newname newobj newvalue nexp ngettext nmake noinline nonamefile noncommercially
nonmultipart npdev npoints npz nss numarray numiter oldmod optionalhook orientated oset otimes ourself pasting
pathologically percents perlinc perlio perltraining pixmap pjoin plistlib polyvander porting ppd precompiled
precompute precomputed prefetch preformatted preloading prettify prio progname proxied puids pullrequestreview purl
pwn pye pyexpat pyfile pyfunc pypug pyston pytb pytester pyxlsb qsort quadruple qyear radviz ragwitz raku rdev rdr
realfile reattach rebind rebuilds recfromcsv recfromtxt recode recvfrom recwarn redirections redraw refiner regents
regexopt reparse replaceable replayed reread rescan resend resizemode retlist reverts rfftn rfn roundtripping rsl
runcode runtests saturate sbt scilab scpufreq scrollable sdists sdxl searchengine seashell secondarily secsleft
selectable semget semop seps serialised setgrent setpriority setpwent setrecursionlimit sge shims shmget shmread
shouldfail shp shuffling sienna sitearchexp sitelibexp sklearn slinear smallint sourceware splines sslcontext ssleay
ssltransport stackexchange stackviewer standin starlark stdcall stripnl structurally sublists subnet suboptimal
subpattern subscripted subsequence subtracts supersedes sweetapp symmetrically synch tabify taskcontext tcsetattr
teardowns tempname testmatrix textbf textedit textension textvariable thistle threadlocal tic timespec timesteps
toggles toks tolerances transitive trims trivially turquoise txz typechecking typedfile typeglob typeinfo typeset typs
tzwin uncased uncompr unconsumed undetermined unigram unixfrom unlinked unmatching unpacks unprintable unrecognised
unsetting unsubscribe unwind urldefragauth usemask usepackage utcfromtimestamp validations varint vmspath waiters
wfile writebackifcopy writeln wstat xarray xcode xdeg xpr xsd xslt ydeg youtrack zdeg zips aab aba abbreviate abca
abstractions acd acero acm acsc actionable adapts addressof addrs adl adtype affirms aggs alen aleph algorithmically
alignable allexcept allocates analogously analyzer analyzes anguilla ansicolor arglist arrayobject arrayrefs arw
asfarray askokcancel askyesno asy asymp asymptote atleast augeas authenticating authkey authorizes autobundle autocast
autoconf autodying autohotkey autosplit autostrip backporting barf bashrc bca belize beq bernoulli bgcd binned binner
bisecting bitnot bitset bitsize bitstream bla blklocs bloat blocs bnf boa bracketing braille brightblack brightblue
brightcyan brightgreen brightmagenta brightred bsdmake bucketizer buildhooks buildtype bundling bypasses bytecodes
bytesescape calamine callee capfd catchall cbl cccccc ccdlflags cdata cedilla certdata cfc cfloat charselector cheetah
chromatic chrs ckfw clazz clf clines clsname cmake cnonce coalescing coexist collectonly colorama colormaps columnar
complevel composes comprehensions conbytes concretely condecimal configdialog confrozenset conftests conjugated
consequent contentless contour controlnet conventionally converges conveying copyrightable cpf creds csd csl csound
cuni cursive customise cutdeg cvt cypher darkblue darkcyan darkgreen darkmagenta darkred datablock dataconn datadir
datamodel dateadd deactivated debugcapi debugconfig debugged declarative decltype decodestring decorating decrementing
decrements defmacro defn deleter denials denominated denormal denormals dequantize dereferenced dfa dfden dfn dfnum
diacritical dirlist disassembly dispersion dlen dml dnsnames doable documentclass docutils dodgerblue doit doseq
dotnet doublestring downgrades dpath dsls dstoff dtarr dtc dtsi dupe egenix einsumfunc ellipses elpi eml endgrent
endoftext endpwent endswitch endtime endwith enfold enqueue enqueued enumerated epilogue epoc equivalency erasing erb
errorifexists erroring evalbytes evicted evt excludelist execfile exename expander expec exportlist expt exrc
externals extralibs failfast falsey falsy fdata fdel fdiv fflush fiddly fifo fileexists fileinput filelike fileread
fillcolor filtername finalizes findsource firstline fixturenames flagsobj flen floored flop flt flx fns foos
fortranname fortranobject fqdn fredric frm fromimport fround fstring fstringescape fstrings fsum fuchsia fuzzing fval
gaussians gdb gdict generalize gentitle geq getabsfile getcontext getctype getdate geterrobj getfixtureinfo
getframeinfo getgid gethost gethostent getmro getnameinfo getnetbyaddr getnetbyname getnode getprotoent getrepr
getroot getrusage getservent getsignal gettimeofday gitignore glossary glsl gnosx gotoline gots gpg gradle grammars
grapheme gregor gridsize gruvbox gsub gsx gte gufuncs gujarati gustavo gzopen haxe heapify helvetica heuristically
hexdump hexlify hexten histograms hline hopper hotfix hpa hsl httponly hyperbolic hyperparser hypofuzz icky icl icol
icom icu ideographic idiv idlerc idxr iex ifnull iglob ilib imin importmode inclusions incpath indentations infixr
inprocess installarchlib instream instructs intelligently interned interning interrogating intl introspected
invalidation inversedict inverting iolang iqr ironpython irq isabstract isc ischaracter iscomplexarray
iscomplexfunction isdatadescriptor isdef iset isinitpath isjunction ismethoddescriptor isqrt isrequired
isstringfunction istext isub itershape itersize ithreads ixx jamo jarondl jiffies jinja jost junctions kangaroo
kannada keenan kennethreitz keylist keynames keyset khmer kindselector kleene kmsg konqueror krekel lastname lceil
ldfrom leftarrow leq lfloor libcurl libtool ligature lightyellow linecolors linewise linktype listchain lithuanian
llist localcontext localfile localtimestamp locators logfire logit logx longformer lreshape lrm lru lsp luau machep
magicfuncs mainmenu malayalam manipulates manipulations manpages manylinux maven maximized maxstring mcls mdtype
meaningfully mediumaquamarine mediumblue memoryviews menlo menubutton mergeend mergestart metachars mhtml mib minexp
minima minmax minsize minuend misalignment mjs mkbootstrap mknod mll modelled moin mojibake mox mrecarray msc mse
msgid muck multiarch multilingual multiplies multivariate mvn mxx nabla nameless nancorr nansem nanskew nasm nbad
ncalls ncftp ncol ncurses ndjson negep neginf nelement netcdf netdb newdata newdtype newfunc newstr newtype nfd nfound
nginx ngood nicerepr niels niemeyer nimrod nlink nmant noinherit nonc nonce noncommercial nopandas normalisation
normalizations normals npfunc nsample nsew nstr ntile nuc nullif objdump obsoleted ode ofek offvalue oldval oliphant
oneliner oneshot onlinepubs onvalue oob ooc oplus opmap orients oriya ortho orthogonality oslash osvers outencoding
outputted outwin overdetermined overkill overstrike overuse pairings palegreen pango paraiso parenmatch parenthesize
parsebytes parsefactories passthrough pathlist pca pconn pensize periodindex perlmod perlsyn perlxs pfullmem pfx pgp
pio pipfile platstdlib plausibly pml possibles ppp pragmata predates prelink prg prm proactively probit provably
prover prs pulldom pushdown putenv pvals pydt pytd pythonapi pythonic qlik qmax qmin qop quadrature quartile quitter
quz radiobutton rceil realname reassigned reattachable rebol recomputes recomputing recoverable redefining redir
redisplay redistributors redundantly referenceable referential reformatted regressor relicensing remapped removals
repmat repos reprcrash reproject reprojected reqtype reschedule retryable reval rewindable reworked rfloor rightarrow
rlcompleter rmsexpand roberta robotframework rol rotary roundtripped roundtrips rowcount royalblue rpcclt rsd runctx
runstring rval savefig sbattery sbl scalate scd sce scols sconn scriptdir scriptfile scrollregion seagreen sectioned
seeding seekdir selectbackground selectmode selfref sendmail sensibly seterrobj setheading sethostent setminus setp
setservent setuponly sfile sfun sgf shellsession shouldstop showsyntaxerror sidewinder sieve signalled simeq
simplifications simulates singleline singlestring sinhala siv sjoerd skipkeys skiplayernorm slackware slist slovak sls
slt sname snobol solarized sourceline sparsified splittype springgreen spt sqf sqlalchemy squeezer sscanf ssp startpos
stashes statsmodels straightforwardly stratified strcat strmatch styledefs subexpressions subfield subframe subkey
subnodes subpart subpragma subref subscripting substrait subtrahend subtrees subword summarizing superuser synced
synchronous synthesize syslog tabnanny tabwidth tainting tango tbstyle tdarr tdf tdqf telldir telnet telugu tera
teraterm testability testcases testcounter testfile textfmts texttt tigetstr timestep timestr timmermans tinyint
tmpnam tmpname toggling tomaxint toto tottime trampoline transcribe transitively transp transposes trimseq tsqf tstr
tsx ttinfo ttynr tuvalu tvf typescript typespec tzconversion tzinfos udiff uffff uit ujson unblocks uncached undefine
underlining undesired undoing unencrypted unhelpful unhex unichr unicodeoutput unicon unicore uninformative
uninteresting unittests unixes unmap unopened unpacker unrepresentable unserialize unsets uparrow updateifcopy uplus
upsilon urbi urlretrieve urn usegmt useshrplib validly varkw vartype vbs velit verbar vmsify vscode vtype warnoptions
wasi watcher watermark wchar webmisc wholetext willmcgugan wkb wle wlen worksheets writerows wsgiref wss xbitmap
xpixmap xpl xticklabels xul yves zipinfo zst aaaaaaaaa aabca aacute ababc abcdefghi abnf abramowitz absmax acb
accented accommodates acct acknowledgements aconf acquires acsch addcomponent addressable adict adlf adls adlx afoul
agda agged aheui ahk ahkl aifc ainv aladdin albanian algebraic aliceblue allowlists alnum altho ambienttalk amdgpu
ancillary androidbp annocpan ansibrightblack ansicolors ansiformat ansys antiquewhite apacheconf apdl apdlexer aplc
aplf apli apln aplo apos applescript applicability applypatch approximations arcname arexx argc arith arturo asax ascx
ashx asmx aspectj asrecarray asscalar associativity astropy atof atoi atomics atreides attrhash attrspec atype
authenticates autocorr autocorrelation autodelegate autodelete autodir autogenerate autohandler autoit automount
autoreset autovivify avaibility aweights axd baabc badargs badger badtestcnt balinese barrie basemake bastian batak
batchfile batmobile bayes bazaar bbcbasic bcrypt bdiv befunge begintitle bgansicolor bgcc bge bgt bibtex bigcap bigcup
bigodot bigoplus bigotimes bigsqcup bigvee bigwedge bilinear bimport bindtextdomain bisection bitorder bitshift
bitwidth biz blanchedalmond blengths blesses blitzbasic blitzmax blp blt blueviolet bmax bmod bmx bodge bokmal
boldface boogie bootstrapped bop bort bottommost boundless boxcar boxprops bpayload bpe bplus bqn bracketleft
bracketright brandl breakable brightyellow brk bsl buildable builddir buildmodule buildroot bulleted burlywood busting
bytestream bytewidth cacheprovider cadetblue cadl caldera callbackserver callpack camkes cando canny canonicalizes
capdl capnp capnproto capprops cascading casefolded cbmbas cbreak cccc ccedil cctx ccuracy cdecl cdots cdr cdtype
cellstyle centipede ceylon cfml cfstatement chai chaiscript charmci charname chdr chebgauss chebinterpolate chebweight
checknull chk chomping chooser chpl chunker cidr cirru cjs classdef classe classifies clc clearscreen cline clipper
clist clj cljc cljs cloglog clojurescript closable clubsuit cmath cmax cml cmplx cnumpy cobol cobolfree codemod codeql
coderefs codeset coffeescript coghlan cogrouped coldfusion colorchooser colormode colorscheme colspec comal
combinatorial commodo commonhooks commutativity comparer compatriots compilations componentpascal computationally
condate configfile confine conformance conformed confusingly conjugates connectable consolas constexpr constraining
containsmods contrived controllable conveys coombs coon coprod coptic copyrights coq cornflowerblue corrects
correspondingly cotan counterclockwise covar cpanel cpants cplint cppm cpsa cputime cristian crmsh croc crocsrc
crontab cryptol csr cssclass ctan ctl ctypedef cuh curdate cvar cythonized daemonic dalvik darcspatch darkgoldenrod
darkkhaki darkolivegreen darkorange darkorchid darksalmon darkseagreen darkslateblue darkslategray darkslategrey
darkturquoise darkviolet dashv dasm dataloader datastore dateline datestr dax dbtable dbuf dcba dcl dctx ddagger ddir
ddl ddtype deadlocking deadlocks deallocate deallocated deallocating debcontrol debsources debundling decref
dedications dedup deeppink deepskyblue defacto defaultdicts defg deflated defstruct degas degrades deindent deleveled
delims delitem delphi denoising denominators denylist deparse dequantized derandomize deserialisation designates
determinable devicetree dhandler diags dialogues diamondsuit dictitems didx dieresis dif dimgray dimgrey
directionality discontiguous displayof disregarded disregarding distinguishable dlpack dlsrc dmake dmesg dnd dnum
docbook dockerfile dof dolmen donatello dosbatch doscon dosini doteq downarrow downharpoonleft downharpoonright dpatch
drafter dragonfly dsrc dstr dtindex dtl duby dumpvalue dval dyalog dyl earlgrey easytrieve ebnf ebuild echdr eclass
ecma ecsrc editorconfig edp eex eiffel elided elisp elp elts emax emojis emoticons emptyset ename encircle endforeach
endhostent endline endnetent endprotoent endservent endtitle enforceable entdig enumerable enumerating ephem erases
erfcx erl errcheck errcode errorbar errorbars errout escript estonian etime euc evoque exactness excrepr excursion
execline exheres exitmsg exlib expandtab exs extempore extractions extrapolate extsep exw ezhil ezt faking fallenstein
fancypack fancysrc fancyvrb fantom farsi fcode fcompiler fcopy federico fennel fergal fetchall ffl fftpack fgets fhtml
fift filecmp fileobject filewrite findfiles findfirst fira firewalls fishshell fixedbold fixedbolditalic fixeditalic
fizz flannery flatline fledged floralwhite floscript flxh fnan fnl fnlm fno foldable followup forestgreen forgetinput
forgets formatvalue formatwarning formfeed fortranfixed foxpro freefem frob fromfd fromflex fromisocalendar
fromtextfile frt fruity fsharp fsi fsize fsl fsrc fstar fsti fsx ftps fullgraph fulltrace funcref functionalities
futhark fuz fweights fwf gawk gbq gbt gcode gcodelexer gcr gdbm gdc gdscript gemfile gemspec generality genshi
genshitext gertzfield getargspec getarrdims getarrdocsign getatime getbasetemp getcode getegid getfortranname getfqdn
gethistoryfile getitems getlogin getmember getmodule getmodulename getnames getnetent getparent getpending getprog
getpw getrawcode getreader gettrace getuseblocks getuser getwriter gherkin ghostwhite gibberish giorsaux giraffe
githubusercontent gleam gleaned glom glslsrc gmake gmtoff gnat golo gooddata googlesql gosrc gosu gotofileline
grammatical graphically graphql greenyellow grok groovy gsed gsp gsql gtrapprox gtrsim gurusamy gvimrc gzclose gzread
gzwrite halfwidth hamburger haml handlebars hardwired harkonnen hasbody hascommon hashability hashmap hasinitvalue
hasmarkup hasresultnote hawat haxeml hazen hbs hcl hdfs healthcheck heartsuit hedden heimes hereof highlighters
histfile hlsl hlsli holdable hookleftarrow hookrightarrow horner hotkey hotkeys hotpink hpp hrl hrules hsa hsail
hspace hspec htable htaccess htmlcheetah htmldjango httpwg hxml hxsl hxx hyb hybris hylang hynp hyperlink hyukjin
ibeta iceweasel icmp icn iconname idc idelete idempotency idnadata idr idris idtype ies ifelse ifn ignoremask igorpro
ijs imagemagick imax impersonate implementer importers imprecise imshow imul inaccuracies incdir incommandcolor
incomparable incompat incurs indianred indiscriminately ine inferences inferencing infixl infolist infringements
infringes iniconfig inipath initialvalue inity inkpot inputted inset insort instrumentation intermixed interoperate
interoperating interrogate intraline ioclass ioke iokesrc iomark ionrock iosrc ipadx ipf ipname ipynb irb irclog
isblank isbytearray ischaracterarray iscontiguous isdouble isempty isfileobj isfloat isfuture isinteger isize ismember
ismoduleroutine isopen isotonic ispkg ispunct isstringarray istate isunsigned iterationneedsapi iterchunks iterindex
iternext iterparse iuf ixs jags jain jasmin jasminxt javanese jawah jbst jcl jconf jdbc jdhedden jdn jlcon jmespath
johab jointype jorenham jproperties jschema jsgf jslt jsm jsonld jsonml jsonnet jsonrpc jsx juttle kanji kbd kconfig
kentnl kenton keras keyarr keycode keyfunc keyname keysym keyval khronos kif kki kmeans koka konkani koston kotlin kpa
kql kshrc kszucs kts kuin kusto kvs kwalitee kwargnames kwon kwonly kws labeltext lagda langle lassoscript lastcmd
lastindex lavenderblush lawngreen lchown lcry lcryptol ldapconf ldaprc ldif leex leftharpoondown leftharpoonup
leftrightarrow legacypath lemonchiffon lessapprox lesssim levs lexemes lexerdevelopment lexername lfoo lgt lhaskell
libcst libdir libm libops libsonnet lidr lidris liechtenstein ligatures lightbulb lightcoral lightness lightpink
lightsalmon lightseagreen lightskyblue lightslategray lightslategrey lightsteelblue lighttpd lighty limegreen lindexer
linelist linenostart linenostep linenumbers linkers linuxconfig linuxfoundation listitems listref literate livescript
lobas localeconv localizes locates loewis logand logfile logior lognot logtalk logxor lonesome longargs longfloat
longleftarrow longleftrightarrow longmapsto longrightarrow lookfor lovelace lozenge lpl lsb lseek lslice ltext lucida
lval macroexpand macs macsyma magicvars mailman makemat makepath mako maltese mangoes manifypods manni mappable maql
marginals materialization matlabsession matthias mawk maxint maxlinelen maxlines maxnofargs maxother maxprec maxval
maxwidth mcfunction mcschema medianprops mediawiki mediumorchid mediumpurple mediumseagreen mediumslateblue
mediumspringgreen mediumturquoise mediumvioletred memoizing memusage menuconfig metafunc mho middleware midnightblue
midnightbsd mif mimetools minicript minid minidsrc minimise minimises minio miniscript mintcream minuscule minval
minvalue misbehaves misrepresentation misspelling mistyrose mjd mkfifo mkmanifest mktables mli mly mms modelica
modelines modulefinder mongolian monkeypatches monotone monotonicity montserrat moocode moonscript mosel
mozhashpreproc mozpercentpreproc mozpreproc mqh mql msb mscgen msecs msk mth mullender multicast multiplications
multiset multithread munge mupad mval mvoid mybucket myconfig mydescriptor mydict myghty mygthy myint nada nameprep
nanj nankurt nanvl navajowhite nawk nbaz nbo nbp nbs ncat ncftpget ncsa ncvalue ndata ndframe negates negating nemerle
nesc nescsrc nestable nestedtext newfile newkey newlisp newspeak nexists nextchar nextitem nextline nfkc nfkd nfs
ngram nicta nio nisi nitems nixos nlines nlst nmax nmin nodejsrepl nofargs nofoptargs noindex noinspection
nomenclature noncebit nonzeros noreply normdir notmuch nounderline nowarn nqp nsh nsi nsis nstore ntbr nthreads nto
nulla nullary nullptr numbair numel nump numpydoc nusmv nvl nvtx nyears nynorsk nyquist oberon objdumb objectify
objectivec objectivej objectpascal objj objname oddity odot oflag ogc oint olderr oldlace oldname olivedrab ominus
onclick onedark oneofs onkey onnxrt oobas openbugs openedge openers openhook openrc openscad optimisations optimising
optimizers optparser orangered orderable orgmode ospeed osx otype ouml outlier outlive overshoot pacman pacmanconf
palegoldenrod paleturquoise palevioletred pangomarkup papayawhip paraguay parasail parenleft parenright parentdir
parsedate parsefile partials passphrase pasthru pastie pathbrowser pcg pclose pcmk peachpuff peacock peername percall
percolate perldata perldepend perldiag perllocal perlrun permuting perp perpetuity persisting phix phtml pickletools
pidl pindex pitfall pkgpath platinclude platlibdir plotf plover plpgsql pmc pmt poi polypow polyvalfromroots pomelo
portugol posh posinf postderef postscr posxy povray powderblue pps ppv praat prange prebuilt preceq predeclare preds
preflight preorder preserver prettyprint privlib probabilistic probs procfile profilers programmatic promela promql
propto prql psc psidx psl psql psysh ptls ptx pulsing purkis pwent pwsh pyargs pybtex pyclbr pydatetime pydistutils
pyext pyfuncitem pylab pylexer pymethoddef pymod pymysql pyparse pypylog pyrepl pytestconfig pytests qbasic qbs qdq
qhull qlikscript qliksense qlikview qll qml qmod qtconsole querable querystring quetzal quis quoprimime quotetabs
quotish qvs qvt qvto qvw radiobuttons ragel rakefile rakudoc rakumod rakutest randbytes randi randomization randstr
rangle rationals rawmode rbcon rbw rbx rconsole rdds rdtype readfile readln readpipe realignment realloc reallocate
realoutfile realpos reaped reapplies reasonml reattached reattempts rebless recheck recision recordmask redcode
reducers refaliasing refcycle referer refspecs regcomp regexs registries rego reimplementation reimplemented
reimplementing reinterpret reintroduced relink rell remainer rematein renderers renviron reopening reorganize repaint
replaying replicating reportinfo representer reproducibility reprtraceback rerunning rescaled rescaling resellers
resolvable resorting resourcebundle respdig responder resultiterable resumption retrievable revalidate revalidation
reversion rewinds rexx rfstringescape rhistory rhtml rightharpoondown rightharpoonup rightleftharpoons rindexer rkt
rktd rktl rmask rms roboconf rocq rohan rollover ronacher rootnode rosybrown rpad rpath rpf rprofile rql rrt rrule
rset rsync rts rundocs runscript runsource rvt rwrap rwx saddlebrown safecheck sandybrown sarathy sarl sasreader
saveable saveas savi saxutils sbatch scad scaml scdoc scherer scriptname scss sdata searchbase searchpath
selectforeground selfcheck sendmsg sentinels separatorsfor seperate sers setdelegate setf setnetent setops setosa
setprotoent setsid setupshow setupterm sety sgb sgi sgr sharedmask sheetnames shellscript shex shexc shifter
shiftwidth shmwrite shortening shortlex showlocals simulating singularity sizehint sizer skyblue slateblue slategray
slategrey slaven slavic slaymaker sliceable sline slotstate slotted slurm slurpy smali smarty smithy sml smoketest
smtp snare snbt sniffer snprintf sobas sockname soffset solidity somestring soong sourcelist sourcepawn sourceslist
spades spadesuit sparql sparsity spc spearmanr specfile specname spicelang spinbox spitfire splicing splitlist
splitroot splus sqcap sqcup sqsubset sqsubseteq sqsupset sqsupseteq squeak squidconf squish sraf srcfile srcinfo ssed
sslproto standardizes staroffice startdir startoftext startperl stashed statvfs stdoffset steelblue stepwise sth
stochastic stopwatch strclass streamer stringy stripall stripcomma strncmp strpath strpos strsplit strtrim subdivide
subdomain subevents subexpression subf subgroups sublicenses submodel subnode subseteq subsubsection subtleties succeq
supercollider superscripts supset supseteq surrogateescaped surrogatepair svh swg swig swin switchover swl syllable
syllables symlinked symlog symmetrical symmetrize syriac systemverilog szorc tablegen tablename tacked tagalog
tarfiles tasm tcshcon tdef tdnat teapot teratermmacro terminalwriter terraform testname testsuite teukolsky thaw
thefile therefor thingsdb thufir thunk thz ticketing ticklabels tiddler tiddlywiki tif timedeltaindex titlecased tlb
tlist tnum toarray tocsc todos todotxt tokenizes toknum tokval topk torchscript tps tputs tradeoff trafficscript
trange transcribed treetop triangleleft triangleq triangleright triplets trippable trt tspan tsql tunneled tuplet
turkic twig twinx twos typecast typecheck typecnt typedefs typeglobs typographic typoscript typoscriptcssdata
typoscripthtmldata typst tzset uarr ucar ucode udbff udfff udo ufdfb ufefc uffef ulp unallocated unannotated
unarchiving unboxing uncancel uncollected uncombined uncomparable unconfigured undelay underflows unhexlify
uninstalling unioned unitary unixconfig unixy unknowns unlicense unmask unpackb unparse unpin unprocessable unprotect
unraisable unreserved unsafely unserialized unshifted unsized unsplit unstacker unsuitable untokenize unweaken unwise
updownarrow upenn upharpoonleft upharpoonright upto uranusjr urbiscript urldefrag urlparts usedl useithreads usepdb
useperlio useragent userbase userincludes ustar uxntal uyghur vagrantfile vala vapi varchar varepsilon vark varnish
varphi varrho vartheta vba vbnet vbscript vcl vclsnippet vclsnippets vclsrc vctreestatus vdash vdtype vectorization
vee verbosely verifpal verilog vfp vgl vhd vhdl viewable ville vimrc vipgrm visualbasic visualprolog vivify vlt vmap
vmsish vname vos vpr vrd vsenv vtable vue vxworks vyper waitfor wallclock watermelon wav wdiff webassembly webidl
weechatlog weirdly wgsl whiley whiskerprops whitesmoke widens wikitext winbatch winbugs windowed windspeed winver wks
wls wlua wordcount workflows wowtoc wren wsf wsgi wsp wspace xbase xbrl xclip xdigit xlen xmi xmlreader xname xnor
xorg xpassed xport xql xqm xquery xqy xsel xten xtend xterm xtick xtlang xtm xxxxx xyzzy yank yara yellowgreen ymax
ymin yoyodyne zeek zenburn zend zep zephir zetasql zipdist zshrc zyx zzdummy aaabbb aaabbc aaba aabbc aabbcde aal
aarni aas ababab abandons abbccc abcabcabc abcb abcc abcdefgh abcdefghijklmnop abracadabra abstracted abstyles abx
accelerators aclose acmp acosec acosech acotan acotanh acpica adacore adbc addend adder addfield addons addrinfo
addrtype addsection addsitedir adhering adjoined adrien adsl advertises affine afmparse afresh agen agpl agrave ahem
ahom akey alef alessandro alexandre alexey aliqua aliquip alldata alligator allkeys allocators alterdot altinstall
altzone amask amatch amdplpa amigaos aml ampas ampere ampm analogues analyser analyzeline andorra anguished annoys
ansiblack ansiblue ansibrightblue ansibrightcyan ansibrightgreen ansibrightmagenta ansibrightred ansibrightyellow
ansibrown ansicyan ansidarkblue ansidarkgray ansidarkgreen ansidarkred ansifuchsia ansigray ansigreen ansilightgray
ansimagenta ansipurple ansired ansiteal ansiturquoise ansiwhite ansixxx ansiyellow antoine anyio anyorder apafml
apiname apop appendices appleton apsl aquilina aramaic arbitary arches arcus argsref argstr argval arias aring
arithmetics armaybe arnon arphic arraybuffer arraymask arrayrange articulation aruba asdasd askinteger askstring asl
asname aspell assamese assignable assubr astyping asv aswf asymmetrical asymptotic asyncqueue athrow atstart
attestation attn attributions aute authen authstr autoconvert autoexpand autoloader autorange autosave averts avestan
avis awry axisa axisb axisc axvlines azores babs baca backlink backreference backreferences bacmp baekmuk bahyph
bangla bangs banjo bao barbados baseid basetemp bbbbb bbi bcast bcb bcde bceil bcmp bcos beerware belarusian besseli
besselj besselk bessely betainc betavariate bezier bfac bfloor bfnrt bfseries bfunc bhutan bibliography bicking
bicubic biggie bigplus bigquery bigsqcap bijection binarizer binder bingosnet binom binops binwidth bior birgmeier
bison bissau bitfield bitgen bitmaps bitmasks bittorrent biu blabla blibdirs blobs blockname blogspot blosclz blowfish
blsft blueoak bmodinv bmodpow bmodule bneg bnok bnorm boehm booktabs bootloader bopomofo borceux bosnian botswana bpow
bradapp brainstorming brandt brighten broadest bronson broot brotlipy brsft bsin bsloadlibs bso bsqrt bsr bsstr bstreq
bstrge bstrgt bstrle bstrlt bstrne bsup btest btn btrim bubbling buflist buginese buglet bugreport buildapi
buildcallback buildcallbacks buildcfuncs buildout buildusevars burlison busdaycal busl bvalues byebye bytesread
byteswapped bzip caaaar caaadr caaar caadar caaddr caadr caar cachedir cacher cadaar cadadr cadar caddar cadddr caddr
cadr callorder callstack canonicalization canonically canvasy capa capstderr capstdout captions cascaded casedkey
casefolding categoricalindex catharon catosl cautionary cbname cbuf ccs cdaaar cdaadr cdaar cdadar cdaddr cdadr cdar
cddaar cddadr cddar cdddar cddddr cdddr cddr cdefs cdla cdrake cdt cecill cellcolor cellpadding cellspacing centering
cern cfitsio cgal chainz chameleon charclass charcnt charref chebadd chebcompanion chebder chebdiv chebdomain chebint
chebmul chebmulx chebone chebpow chebsub chebtrim chebval chebvander chebx chebzero checkbox checkmk chflags chg chirp
christoph christophe chromium cillum circumflex circumvention cjk clamper clarifies clartistic claudio clearables
clearerr clef cleverly clisp closers clz cmdloop cmv cnames cnan cnx codegen codemods codeop codetagify codetags
codings coinductive colitem collations colliding colorformat colorization colorizes colorless colortbl colspecs
columnwise colwidth combinatorics commandid commentchar commutatively comodo compensates competes compiletime
completekey complexjson compmt compressible comptype conceivably condor configpm conformer congruence consents
consequat constname construe containscommon contaminate contentful contentype contractions convergent conveyance
convolutions copier copyable copymode copyswap coredump corelist cosec cosecant cosech cotanh coutput cpal cpansign
cpol cppclass cppmacros cpt craigberry crazily createcommand createfuncwrapper createsubrwrapper cref cronyx crossword
crud cryptoswift cryptsetup crystalstacker cset csock csvs cto cua culpa cumproduct cumulated cumulatively cupidatat
cupy curitems curline curren curselection customizations cwidth cxy cycler daan dadd daemonize dandy darken darnell
databricks dataend datafile datasend datasize datatree davem dba dbg dbgprefix dbs dcf dclone ddddd dddddd ddf ddffdd
debiasing debuggability debugobj declaratory decorates decr decreasingly decrypted dedented defaultdeletechars
defaultdeps defaultextension defaultfilename deff defmethod defprotocol defval defvar delimitor demote demoted
densities depargs depr deprecates dequeue deriving descrip deselect deserializer deserializing deserunt designations
destfile destpath destructively destructors destructuring determ deutsch devdocs deviance devmajor devminor devtools
dfi dfile dgeqrf dgettext diacriticals dictlike diffed diffmark digia digirule dimspec dingbats direntry disambiguates
disambiguation disassembled disassembler disconnection discretize discretizer discriminators disjunctive displayname
disposes distclean distname diverged dizzy djangoproject djibouti dlist dllexport dmlc doane doccomment doco
docsignature dofile dogfood dolist dolore dolowercase domained dominica dominus dorgqr dotimes dotseqn dout dower
downsampling dparts dqstring drl dropin dsdp dsearch dston dtnat dtoa dufresne duis duped dvipdfm dword dwrap ecos edf
efdg efl egid egx eheader eigen einat eiusmod elementname elen elide els embarrassingly embedder emerg emitter emsg
emulators encmodver encodestring endl endlines endtry enduntil enhancingperf enim enna enteract entereval entersub
entessa environb envname envvar envvars epact epics epl epochs eql equalities eres eret erickt eritrea erlpl errin
errisinstance esatclear esse esub esup etalab etype euclid eudatagrid euid eula eupl eurosym evals evaluators eventlet
eventtime evicting ewe ewmcov excclass excepted excepteur exclamdown exclusivity exconly excs execlp execubot execve
exercitation exhaustively exhausts exitfunc exploratory expovariate extbuild extliblist eyeglasses facecolor factoring
factorizing faintest fallthru faqs faroe fastcwd fastmath fawkes faz fbb fbm fcmp fct fdict fdk felipe fenneberg feof
fetcher fetchmethod ffast ffdddd ffffcc ffile ffloor fgcolor fgh fibonacci fiddled fieldmask fileclose filecopy
fileinfo fileio filelock fileopen filepaths filesizes filetests finalizing findable findlinestarts findtext finf
firstname firstweekday fixin fixnum fixturename floatpart floss flqq fltk flushoutput fmul fneg fone foobarbaz fooo
formalized formatarg formatargspec formatargvalues formattername formatvarargs formatvarkw fparts fpr fpu framer
frameworx frc freeimage freemem freertos freethreading fregion freshness friendlier frobenius fromarray frombytes
fromname frontmost frowning frqq fscanf fsfap fsful fsfullr fsfullrsd fsfullrwd fshape fsub ftest ftl ftplib fugiat
fullcheck fullcommand fulltext funcdef furuseth fuzzer fwlw fwork fws fysh fzero galician gammaln gandiva gaynor
gccversion gcsfs geiger generalised generalizes genitems gentoo gerhard gerrit getargvalues getbit getblock
getcallstatement getchar getclass getctime getdimension getfd getfixture getfixturemarker getgr gethash getheightwidth
gethookproxy getimfunc getlineno getlist getname getpat getproto getpymethoddef getrestdoc getserv getset
getsitepackages gettime gettype getusercode gex gfdl ggreater giftware givens gladman globalnames glslang glulxe
glwtpl glyphs gmm gmsh gobbles gondi googlesource gory graalpy grainger granular greaterapprox greatersim greenlet
grenada greyed greys gridspec grob grouplist gsoap gstreamer gtest gtkbook guadeloupe guernsey guesswork guillemotleft
guillemotright gurmukhi gutmann guyana gzeof gzreadline hackery hackiness haiku halffloat harald harnesses
hascallstatement hasdst hasexternals hashables hasher hashfunc hashjoin haskellreport hatchling hauntsaninja hausa
hbar hdname hdparm headerless helpmanual henney heredocs hereinafter hermadd hermann hermcompanion hermder hermdiv
hermdomain hermeadd hermecompanion hermeder hermediv hermedomain hermegauss hermeint hermemul hermemulx hermeone
hermepow hermesub hermetrim hermeval hermevander hermeweight hermex hermezero hermgauss hermint hermmul hermmulx
hermone hermpow hermsub hermtrim hermval hermvander hermweight hermx hermzero heroku hewitt hexagon hidapi hidetip
hippocratic histsize hkey hls hmmm hmong holdovers hostent hovertip hpe hpnd htmlentitydefs htmltidy htop httpclient
hungarumlaut hushed huuid hyndman hynek hypergeom hyphenate hypothetically iacute iand idify idiomatic iec ifilter
ifilterfalse ignorenulls ignoretz igo ijg ilist ilocs imatix imitates impls impure imputed imputer ims inactivity
inadvertent inapplicable incantation incididunt inclusively inconsistently incref incubator indemnification indep
indexgroup indir indivisible inductive infeasible inferable infi infinitum inicfg inifile initcap initcommonhooks
initialdir initialfile initializations injective inlinable inlist innerproduct innosetup inodes inputbox inputstream
inrange inria insensitivity insertfilterafter insertofftime insleft inspectable installdirs installsitearch
installsitelib installvars instants intb interbase intercalary intercepting interchangeably interfaced interix
interrupting intersected intializer intraday invalidating invalids invariance inverses invlist invocand iobinding
ionel iowait ipaddr ipady ipl ipp irange iri irix irm irure isallocatable isarrayofstrings isawaitable isback isbool
ischar iscntrl iscstyledirective isdevdrive isdummyroutine isearch isf isframe isgraph isint islogicalfunction
ismethodwrapper ismount isnaobj isnot isnotnull isnumber isomorphism isoparser isprivate ispythonsource issequence
isthreadsafe istop istraceback isvalid isvariable isxdigit itamar itemconfigure itemsets itercolumns iterencode
itermerged iterrange iterupgrade itokens itshape iufb iver ivoire ixor jakub janky jansen janssen jarray javadoc
javamail jdt jieluo jil jis jkeenan joline jove jpl jpnic jrdds jreback jsc jsondecode jspi jsq julien junitxml jussi
justo kaa kana kashmiri kastrup kazlib kbhit kebab kemenade kendalltau kevlin keyopts keypad keyscan keysets
keywordcase khitan kib kicad kite kjd klaka knobs koenvo kollar kolmogorov koskela kuhn kwdefaults kyrgyzstan labore
laborious laboris laborum lagadd lagcompanion lagder lagdiv lagdomain laggauss lagint lagmul lagmulx lagone lagpow
lags lagsub lagtrim lagval lagvander lagweight lagx lagzero lambig lamneg langa larr lasterror lasti lastpos laszlo
latents latexdoc latn latvian lbnl lbound lbrakk lchmod lcol ldb ldots leadsto leapcnt leapdays leeuw leftovers
leftwards legadd legcompanion legder legdiv legdomain leggauss legibly legint legmul legmulx legone legpow legsub
legtrim legval legvander legweight legx legzero leont leptonica lerp leverages levshape lexicons lflag lfw lgpllr lhd
libedit libfoo libinternals libnetcfg libpng libpri libpython libscan libselinux libtelnet libtiff libutil
libwhirlpool libwriters licenseref licensors liliq linaro linden linefeeds lingl linkext linkto linter listagg
literalinclude lless llgpl llll llrrl lmask lngamma loadblessed lobj lockfile logabsdet logb logout lolwat lookaround
lowerkey loz lparr lpath lpd lppl lrrr lsdir lstripped luhn lukas lukasa luminance lwrap lxr lxy lydian lysator macdef
machar macholib mackerras macr magaz magna mailhost mailprio mainmodule makasar makeaperl makedir makeindex malawi
malay maliciously manicopy mapred marathi marek markinnerspaces markoutercomma marquesas marshaled marshalled
marshalling martinique massaging mastercard matchers matchobj materialising mateusz mathjax matthewtoia mauritius
maxdict maxime maxlevels maxlist maxpool maxx mayan maybesave mayotte mbignum mbox mcphee mdata mdf melon meminfo
memmove mende menubar menuitem merchantable mergeable metacharacter metamail metavars mget mgrs mha microbatch
midarrow middot midyear mimalloc minimums minint minpack minusplus minutely miros misbehave miscellany misconfigured
misinterpreted misnamed missings mistype mistyped mitnfa mitsuhiko miyagawa mkmyconfig mlsd mmixware mnemonics mockfs
moddoc modifiedfollowing modifiedpreceding modpath moduleauthor moduledocstrings mohsen mojibacked moldova mollit
mongodb monkeypatched montanaro montenegro mortem motosoto mousewheel mout movable movefile mpi mplus mput mrec msort
mst msvccompiler mswin mtimes mtll mtype mulanpsl multicolumns multics multilevel multimodal multiprocess multivalued
munged mup mustn mydf myla myprintonce myproto myrepo mywarnonce nabc nagy naist nameargspattern namelen nancov naoki
nargminmax nats natsort naumen nbfields nbins nbpl ncbi ncgl nchar nchars ncmp ndb ndescr ndistutils ndk nepali
netaddr netent netrek netstat nettverk nevermind newa newbuffer newcats newcol newdf newframe newlen newlevel newlib
newmask newpos newsletr newval nextgen nfields ngpl ngrep ninf nis nist niue nkeys nlev nlod nlp nlpl nnan noarch
nocase nocheck nodelay nodoc noecho nomethod nona nonblocking nonchar nonconforming nonexisting nonnumeric nonpositive
nonterminals noops noopt norecurse normalising nosigint nosl nostrud noteq notfound notifying nottin nouns noverbose
noweb npath nper npl npos nposl npst npts nrow nskip nthis nthree ntia ntilde ntraceback ntwo nugent nuke nul
nullcount nullifzero nulps numerals numerators numf numification numlines numpystr nunit nushu nworld nws oar obeys
objecttable obligate occaecat occt oclc odbl odc officia offis offs ofh ofl ogdl ogham ogl ogtsl ohl ointegral olb
oldap oldi olfl omask oml onehalf oneletter onequarter oneway onkeypress onlyfuncs onmessage ontimer oof ooo
opaqueredirect oparg openblas opendocument openib openjdk openpbs openssh openvision openvpn opl optarg optik
optimiser optimistically optionmenu optprint opubl opus orderby orderedness ordfeminine ordinate ordm ordmasculine
oreilly orm ornaments ortmodule osage osi osl oslevel ostrich ostype otherldflags otp outdent outerproduct outf
outname outneeds overallocation overrule overruns packagename packpath padl pagers pahlavi palau panes paramspec
pariatur patchings pathext pathspec pbmplus pcolor pddc pdfs pdm peekaboo peeking peephole peerhost pensive perlapi
perlconfig perlfaq perlguts perllocale perlmonks perlobj perlpath perlref perlsec perlshr perluniintro persevere
pexpect pfannschmidt pgids pgm phoenician phong pibs pictographs piers pievilainen pinard pinyin pitrou pivoting
pivots pkey pkgconf pkgconfigdir pkgload pkgname pki plainpager plexus plusminus plx pmfile pnmstitch pnum pobj
podchecker podfile pois polycompanion polydomain polyfill polyform polygraphy polyone polyparse polytrim polyx
polyzero pooler portably posixmodule posonlyargs postcommand postel powerpc ppl ppt pradet precalculated precludes
precomp predeclared prefencoding prefixexp prefixify preformat premodified pretends pretium prewitt prioritized prn
probfuncs processable procs procuring proident promotable proofing protoent prototyped prymmer pset pseudocode psfrag
pss psseries psutils pte ptype publicdomain punjabi pybind pyca pyconfig pydocsign pydocsignout pyfiles pygmentsdoc
pymalloc pymodeline pyos pyperclip pyreadstat pythonpath pyyaml qlinear qnames qnn qnode qpl qrange qth qtype
qualnames quantified quaternion questiondown queuing quisque quxx qwt radvd raiseonerror ramen randel rangeindex
rankdata rarr rathgeber rationalize ravelled rawinflate rawsock rbrakk rbv rcheck rcl rcs rdb rdisc rdns readahead
readback readfp readtable realclean reallocates realtime reapplying rearranging rebinding rebinds recalculated
recalculation rechunking reconstituted recursed recvmsg redaction redeclare redirector reexposed refcnt refcounting
refinements reformatting regexpr regularized reify reimplement reindent reini reinsert reinstalled rejections rejoin
rejoins relabeling relabelling relbar relocatable remainders remapping removecolors removedir removedirs rene
reorderable reorders reorganized repeatability replacefunc replacer replays replicates reposition reprehenderit
reprentries reprfileloc reputations resamplekey resids resizing resolv restoredot resurrecting retbins retcode
rethinking retitle revamp reverting revising revisionid rexmatch rezic rflags rfunc rhd rhecos rhubarb rightwards
rlabels rle rlimit rmbadname rmenu robj robotparser robustness roi romic ronny roskind rosser rouchal routnote rparr
rpl rplus rpos rpsl rrdtool rready rscpl rslt rtt runeval rvsn rwb safronov salzenberg samaritan sameopenfile
sandboxing sanely sanitized sapien sarr saver saxophone saxpath sbin sca scaffolding scaleb scanf scea schemeless
schemereport schlawack schnell schur scls scmp scriptnames scrollbars scrutineer scsys scx sdiskusage searchdirs
searchphrase sebastien secant seeked segev segfaulted segfaulting semiconductor semidefinite seqs sequencer servent
servername sessionfinish setdefaulttimeout setdiff setdims setjmp setop setpgid setprofile setrlimit settimout
settitle settype setvar setwriter setx sgml shamrock shantanu sharedctypes shavian shazow shdist shf shiftjis
shiftleft shiftright shiftrightunsigned shlomi shortletter showfliers showtip shrpenv shwtemp sidecar sidestep
signifying signups sigpipe simplex simplification sindhi singe singlequote sint sinus sissl siunitx skipcheck
skipfuncs skiplines skipper skylark sleepycat slicers slovene slshape smail smi smirnov smlnj smoothness smppl smtplib
snan snia sniffed snmp snowflake soabi sockfile socksocket softsurfer sogdian solidus somedir sortedlist sottile
sourcefile sourcelines sparc sparingly sparkles sparray specializations specialttype specifiable spelt sphinxext spits
splain splituser sprank sprefix sqinter sqm sqstring squashed squasher squnion sref sres srl srs ssg sslkeylogfile
sspl stabilityai stanza startat startcount startfile startindex startline startpath startsomethingwith starttime
statefile statemachine statestack statetokens stdtypes steward stileturn stinner stipulate stratum strchr strcols
strcopy strdates strictest strictfp strictures stricturl striding stringdtype stringio stringwise strjoin strl
strlower strm strrev strtod strtok structuring strupper strval stty stunnel stupidly sturges styledef styleguide
stylename stylers stylized stype subcode subcontext subdividing subdtypes subforms subheadings subinterpreters
subjectively sublexers sublicensing submenu submessages submits subpackages subpatterns subprogram subprograms subr
subshell subspace substates subtractions subtyping subunit sugarcrm suitability summarization summarizer sundanese
sunflower sunpro sunt supercookie suppressible surd svalue svar svm swallows sweigart swf swi swrule syllabics
synchronizing sysid syspathinsert systemics systime tabbed tablefmt tabstop tabstyle tabulation tada tagdefs
tajikistan takeable tangut tapr tarballs tardist targop tars tatsuhiko tblexer tbreak tcls tdir tdser technet
templated temps terminalprogress termreadkey testable testanything testattr testdir testpaths testregex testscollected
testsuites texname textasciicircum textasciitilde textbackslash textcent textcurrency textdegree textdomain
textonehalf textonequarter textordfeminine textordmasculine textregistered textthreequarters tgetent tgppl thirdeye
thisclass threeparttable threequarters thykier tianleiwu tibshirani tidier tids tiling timecnt timediff timelike
timestampadd timestampdiff timeval timsort tinv tipo tipwindow tiuk tkraise tline tmate tmax tmpval toascii todense
toeplitz toflex toia tokelau tokendef tokendefs tokeneater tokenmerge tokenstring tomi tonga tonumber toolbox topdown
topologically torchaudio torchvision torvalds tosl toxml tparm tpdl tpls tracers tranpose transliteration trauring
traverses treelet triangulate trickery trickier trigamma trs trsock truncted trustedqsl truthiness trylock tser tset
tsm tsn tspecials tss tsv ttf ttimestamp ttips ttm tturnstile ttwl tukey tunnelled turkmenistan turnstile
turtlegraphics tuv twofish twoshortplanks typecase typechar typecheckers typeddict typeless tzpath tzrange tzrangebase
tzwinlocal uaaaf uaabd uaabe uaabf uaada uaadb uaadc uaadd uaade uaadf uaaea uaaeb uaaec uaaed uaaee uaaef uabbf uabea
uabeb uabec uabed uabee uabef uabfa uabff ubdl ubnd ubound ucd ucl uda udir ufada ufaff ufdef ufdfc ufdfd ufdfe ufdff
ufefd ufefe uffbe uffbf uffca uffcf uffda uffdc uffdd uffdf uffec uffed uffee ufffb ufffc ugaritic uic uidl uinteger
ulbrych ulem ullamco umax umich uml unadorned unalias unanchored uncommitted uncompilable unconsolidated unconstrained
unconverted unctrl underspecified unevaluable unexpanded unfilled unforce unhide unichar unidata uninst unixcrypt
unixpath unlabeled unlhd unloadable unmanaged unmark unmarshal unnormalized unorm unowned unpatched unpicklable
unpivoted unprivileged unquotes unreferenced unresolvable unrhd unroll unsatisfiability unsetenv unsort unstyled
untarred unwraps unzipped upcasted updateable updown uppercasing upsets upshot urdu urt usec usecol userdir usetabs
utcoff utilise utopia uucp uuencoded uuml uvloop uyt uzbekistan vagaries valentin validatecommand valign valueless
valuetype vanishingly varbinary varda variances vdata vdt veillard vendorarch vendorlib veniam verifications verifier
versicolor vestige vetterling vformat vge viacode viewitems viewkeys viewvalues violators viscii visualized vobj
voluminous voluptate vostrom vpp vps vset vsftpd vsl vwait waffle waittime waives watcom wavg wbits wcheck wcswidth
wcwidth weakly weasel webworker weirder weirdness werkzeug wgt whatis whisker whoops wikis winsock woefully
wolframalpha wordwrap workalike workerinput worksheet wout wouters wraplist wready writeability writefile writemain
writemasked wschar wset wstokentype wstring wstt wsuipa wsum wtfpl wwl wxwindows wxyz xbar xcorr xdata xdebug xedges
xerox xfer xfig xfl xid xinetd xint xkeyboard xlabels xlock xmap xnet xpass xready xserver xset xskat xsub xts
xxxxxxxx xzoom yaari yaron yearday yedges yiddish yint ymask yoruba yourfilter yourformatter yourlexer yourmodule
yourstyle ypl yticklabels yuck yusuke zarr zeeff zefram zeroifnull zilla zimbra zinfo zinoviev zoomed zoomheight zpl
zsqrt zulu
""".split()
