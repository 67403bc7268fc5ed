"""The housing-survey questionnaire, described as data.

Each card column of the extract is one ``ColumnSpec``: its name in the CRM card
table, its name in the extract and its role.  Every operator takes its column
lists from here, so the flag list, the coded columns and the projection cannot
drift apart.

Roles:

- ``guid``: a CRM record identifier, kept as text.
- ``key``: the card number, the business key of a card.
- ``year``: the survey year, which also splits the output.
- ``code``: a numeric option code, decoded into its label.
- ``flag``: a yes/no answer, stored as boolean or as text, labelled Yes/No.
- ``number``: a count or a year, passed through.
- ``money``: an average rent, passed through.
- ``text``: free text, passed through.
- ``time``: a CRM timestamp, passed through.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ColumnSpec:
    source: str
    output: str
    role: str


# The extract's card columns: CRM source name, extract name and role, in the
# extract's projection order.  The names are the data contract of the extract
# (misspellings such as "questoin" included) and must not be changed.
CARD_COLUMNS: tuple[ColumnSpec, ...] = tuple(
    ColumnSpec(*row)
    for row in (
    ("survey_cardid", "cardidlookup", "guid"),
    ("survey_cardidnum", "cardid", "key"),
    ("survey_structureid", "structidlookup", "guid"),
    ("survey_sahsrsyear", "surveyyear", "year"),
    ("survey_regionalmailbox", "regmailbox", "text"),
    ("survey_address", "address", "text"),
    ("ownerid", "owner", "guid"),
    ("statecode", "status", "code"),
    ("survey_sortcode", "specsort", "text"),
    ("survey_dwellingtype", "dweltype", "code"),
    ("survey_ownermanagertype", "q1_ownermanager", "code"),
    ("survey_otherownermanagertypespecify", "q1_otherrole", "text"),
    ("survey_respondent_label", "q2_respondent_label", "text"),
    ("survey_newcontactrole", "q2_newcontactrole", "code"),
    ("survey_geo_location", "q2_geo_location", "text"),
    ("survey_contact_primary", "q2_contact_primary", "text"),
    ("survey_contact_secondary", "q2_contact_secondary", "text"),
    ("survey_providenewcontactdetails", "q2_options", "code"),
    ("survey_issocialaffordable", "q3_sahconfirm", "code"),
    ("survey_isprojectname", "q4_identifierconfirmation", "code"),
    ("survey_projectname", "q4_identifier", "text"),
    ("survey_isfegovernment", "q5_type_a", "flag"),
    ("survey_isprovincialgovernment", "q5_provownertyp", "flag"),
    ("survey_isterritorialgovernment", "q5_terrownertyp", "flag"),
    ("survey_ismunicipalgovernment", "q5_muniownertyp", "flag"),
    ("survey_isaboriginalindigenousgovenmentownertype", "q5_abinownertyp", "flag"),
    ("survey_isnonprofit", "q5_nonprofitownertyp", "flag"),
    ("survey_iscooperative", "q5_coopownertyp", "flag"),
    ("survey_isprivate", "q5_privateownertyp", "flag"),
    ("survey_ownertypeother", "q5_otherownertyp", "text"),
    ("survey_isotherspecify", "q5_other", "flag"),
    ("survey_question5options", "q5_options", "code"),
    ("survey_isdoestheownermanageittoo", "q6_managsameasowner", "flag"),
    ("survey_isfegovernmentmanager", "q6_fedrmanagtyp", "flag"),
    ("survey_isprovincialgovernmentmanager", "q6_provmanagtyp", "flag"),
    ("survey_isterritorialgovernmentmanager", "q6_terrmanagtyp", "flag"),
    ("survey_ismunicipalgovernmentmanager", "q6_munimanagtyp", "flag"),
    ("survey_isaboriginalindigenousgovermanagertype", "q6_abinmanagtyp", "flag"),
    ("survey_isnonprofitmanager", "q6_nonprofitmanagtyp", "flag"),
    ("survey_iscooperativemanager", "q6_coopmanagtyp", "flag"),
    ("survey_isprivatemanager", "q6_privatemanagtyp", "flag"),
    ("survey_managertypeother", "q6_othermanagtyp", "text"),
    ("survey_isothermanager", "q6_other", "flag"),
    ("survey_question6options", "q6_options", "code"),
    ("survey_isfegovernmentsurveyquestion8", "q7_fedrgovtyp", "flag"),
    ("survey_isprovincialgovernmentquestion8", "q7_provgovtyp", "flag"),
    ("survey_isterritorialgovernmentquestion8", "q7_terrgovtyp", "flag"),
    ("survey_ismunicipalgovernmentquesion8", "q7_munigovtyp", "flag"),
    ("survey_isaboriginalindigenousgovernmentquestion8", "q7_abingovtyp", "flag"),
    ("survey_isotherquestion8", "q7_other", "flag"),
    ("survey_governmentotherquestion8", "q7_othera", "text"),
    ("survey_question7options", "q7_options", "code"),
    ("survey_isfegovernmentquestion9", "q8_fedrfundtyp", "flag"),
    ("survey_isprovincialgovernmentquestion9", "q8_provfundtyp", "flag"),
    ("survey_isterritorialgovernmentquestion9", "q8_terrfundtyp", "flag"),
    ("survey_ismunicipalgovernmentquestion9", "q8_munigovtyp", "flag"),
    ("survey_isaboriginalindigenousgovernmentquestion9", "q8_abinfundtyp", "flag"),
    ("survey_isotherquestion9", "q8_other", "flag"),
    ("survey_fundingagreementotherquestion9", "q8_othera", "text"),
    ("survey_question8options", "q8_options", "code"),
    ("survey_isfamilieswithchildren", "q9_withchildren", "flag"),
    ("survey_issinglewomenquestion10", "q9_singlewomen", "flag"),
    ("survey_issinglemenquestion10", "q9_singlemen", "flag"),
    ("survey_isseniors", "q9_seniors", "flag"),
    ("survey_isyouthquestion10", "q9_youth", "flag"),
    ("survey_isimmigrantsrefugees", "q9_immigrantsrefugees", "flag"),
    ("survey_ispersonsphysicaldisabilitiesquestion10", "q9_physicaldisabilities", "flag"),
    ("survey_ispersonsmentaldisabilitiesquestion10", "q9_mentaldisabilities", "flag"),
    ("survey_isveteransquestion10", "q9_veterans", "flag"),
    ("survey_isfirstnationsquestion10", "q9_firstnations", "flag"),
    ("survey_ismetisquestion10", "q9_metis", "flag"),
    ("survey_isinuitquestion10", "q9_inuit", "flag"),
    ("survey_isvictimsdomesticviolencequestion10", "q9_domesticviolence", "flag"),
    ("survey_isexitinghomelessnessquestion10", "q9_homelessness", "flag"),
    ("survey_othermainclientele", "q9_othermainclientele", "text"),
    ("survey_isothersmainclientele", "q9_other", "flag"),
    ("survey_question9options", "q9_options", "code"),
    ("survey_isheatquestoin12", "q10_heat", "flag"),
    ("survey_ishotwaterquestion12", "q10_hotwater", "flag"),
    ("survey_iselectricityquestion12", "q10_electricity", "flag"),
    ("survey_isparkingspacesquestion12", "q10_parkingspace", "flag"),
    ("survey_iscabletvquestion12", "q10_cabletv", "flag"),
    ("survey_isinternetwifiquestion12", "q10_internetwifi", "flag"),
    ("survey_isnumberofappliancesquestion12", "q10_appliances", "flag"),
    ("survey_numberofappliancesquestion12", "q10_numberofappliances", "number"),
    ("survey_isfurnishedquestion12", "q10_furnished", "flag"),
    ("survey_isotherquestion12", "q10_other", "flag"),
    ("survey_rentpriceotherquestion12", "q10_othera", "text"),
    ("survey_question11options", "q10_options", "code"),
    ("survey_buildyear", "q11_buildyear", "number"),
    ("survey_buildyearactualorestimated", "q11_buildyear_actual_estimate", "code"),
    ("survey_buildyearknown", "q11_options", "code"),
    ("survey_isallwoodframeq15", "q12_allwoodframe", "flag"),
    ("survey_isconcreteblockwallsframeq15", "q12_concretewallsframe", "flag"),
    ("survey_isbrickwallsq15", "q12_brickwallsframe", "flag"),
    ("survey_issteelstudwallscoveredwithsidingq15", "q12_steelwallsframe", "flag"),
    ("survey_isstructuredsteelframeq15", "q12_structsteelframe", "flag"),
    ("survey_isotherq15", "q12_other", "flag"),
    ("survey_otherspecifytextquestion15", "q12_othera", "text"),
    ("survey_question15options", "q12_options", "code"),
    ("survey_isforcedairfurnacequestion17", "q13_forcedairfurnace", "flag"),
    ("survey_forcedairfurnaceoptionsquestion17", "q13_forcedairfurnaceoptions", "code"),
    ("survey_isheatpumpquestion17", "q13_heatpump", "flag"),
    ("survey_iselectricbaseboardsquestion17", "q13_electricbaseboard", "flag"),
    ("survey_ishotwaterorsteamradiatorsquestion17", "q13_hotwater", "flag"),
    ("survey_isheatingstoveoilwoodgasquestion17", "q13_heatingstove", "flag"),
    ("survey_isotherspecifyquestion17", "q13_other", "flag"),
    ("survey_primarymaterialsusedother", "q13_othera", "text"),
    ("survey_question16options", "q13_options", "code"),
    ("survey_iselevators", "q14_elevators", "flag"),
    ("survey_structelevatorcount", "q14_elevatorsnumber", "number"),
    ("survey_isstreetlevelentrance", "q14_streetlevelentrance", "flag"),
    ("survey_iswidedoorwaysforwheelchairs", "q14_widedoorways", "flag"),
    ("survey_iswheelchairramps", "q14_accessramps", "flag"),
    ("survey_ishandrailsincommonareahallwayaccessfeat", "q14_handrails", "flag"),
    ("survey_isstairliftthroughfloorliftaccessfeat", "q14_stairlift", "flag"),
    ("survey_appropriatedoorhardwareaccessfeat", "q14_appropriatedoordhdwr", "flag"),
    ("survey_iselectricdooropeneraccessfeat", "q14_electronicdooropener", "flag"),
    ("survey_iskeylessentryaccessfeat", "q14_keylessentry", "flag"),
    ("survey_isaccessibleparkingaccessfeat", "q14_accessibleparking", "flag"),
    ("survey_isscooterwheelchairsstorageareaaccessfeat", "q14_scooterstorage", "flag"),
    ("survey_ispavedwalkwayaccessfeat", "q14_pavedwalkways", "flag"),
    ("survey_isotheraccesfeature", "q14_other", "flag"),
    ("survey_otheraccessibilityfeatures", "q14_othera", "text"),
    ("survey_question18options", "q14_options", "code"),
    ("survey_question22options", "q15_buildinglastestimation", "code"),
    ("survey_basedonbca", "q16_buildingcondition", "code"),
    ("survey_isfoundationquestion26", "q17_foundation", "flag"),
    ("survey_issuperstructureframequestion26", "q17_superstructure", "flag"),
    ("survey_isroofingquestion26", "q17_roofing", "flag"),
    ("survey_isexteriorenclosurequestion26", "q17_exteriorenclosure", "flag"),
    ("survey_isinteriorconstructionquestion26", "q17_interiorconstruction", "flag"),
    ("survey_isplumbingquestion26", "q17_plumbing", "flag"),
    ("survey_iselectricalquestion26", "q17_electrical", "flag"),
    ("survey_ishvacquestion26", "q17_heatingventilationac", "flag"),
    ("survey_isunitsquestion26", "q17_units", "flag"),
    ("survey_iselevatorsquestion26", "q17_elevators", "flag"),
    ("survey_isfireprotectionquestion26", "q17_fireprotection", "flag"),
    ("survey_isexteriorsiteimprovementquestion26", "q17_exteriorsiteimprovement", "flag"),
    ("survey_isotherspecifyquestion26", "q17_other", "flag"),
    ("survey_otherspecifytextquestion26", "q17_othera", "text"),
    ("survey_question25options", "q17_options", "code"),
    ("survey_totalnumberofunits", "q18_totutct", "number"),
    ("survey_totalnumberofunitsknown", "q18_options", "code"),
    ("survey_sahrsunit", "q19_totsbzutct", "number"),
    ("survey_question29options", "q19_options", "code"),
    ("survey_sahrsbed0unit", "q20_bachunit", "number"),
    ("survey_sahrsbed1unit", "q20_bed1unit", "number"),
    ("survey_sahrsbed2unit", "q20_bed2unit", "number"),
    ("survey_sahrsbed3unit", "q20_bed3unit", "number"),
    ("survey_sahrsbed4unit", "q20_bed4unit", "number"),
    ("survey_question30options", "q20_options", "code"),
    ("survey_newhouseholdoccupiedstudio", "q21_bachoccupiednewhh", "number"),
    ("survey_newhouseholdoccupied1bed", "q21_1bedoccupiednewhh", "number"),
    ("survey_newhouseholdoccupied2bed", "q21_2bedoccupiednewhh", "number"),
    ("survey_newhouseholdoccupied3bed", "q21_3bedoccupiednewhh", "number"),
    ("survey_newhouseholdoccupied4bed", "q21_4bedoccupiednewhh", "number"),
    ("survey_question21options", "q21_options", "code"),
    ("survey_totalnewhouseholdoccupied", "q22_totoccupiednewhh", "number"),
    ("survey_totalnewhouseholdoccupiedknown", "q22_options", "code"),
    ("survey_rentbasedonoperationalcostsquestion32", "q23_rentoperationalcots", "number"),
    ("survey_rentgearedtoincomequestion32", "q23_rentgearedtoincome", "number"),
    ("survey_rentsetagainstthemarketrentforquestion32", "q23_rentsetagainstmarket", "number"),
    ("survey_rentisfixedbyanexternalentityquestion32", "q23_rentfixedexternal", "number"),
    ("survey_otherrentmechanismspecifyquestion31", "q23_otherrentmechanism", "flag"),
    ("survey_otherrentmechanism", "q23_otherrentmechanisma", "text"),
    ("survey_unitswithotherrentmechanismquestion32", "q23_otherrentmechanismnumb", "number"),
    ("survey_question31options", "q23_options", "code"),
    ("survey_numberofvacantunitsstudio", "q24_vunitbach", "number"),
    ("survey_numberofvacantunits1bed", "q24_vunit1bed", "number"),
    ("survey_numberofvacantunits2bed", "q24_vunit2bed", "number"),
    ("survey_numberofvacantunits3bed", "q24_vunit3bed", "number"),
    ("survey_numberofvacantunits4bed", "q24_vunit4bed", "number"),
    ("survey_question32options", "q24_options", "code"),
    ("survey_question36options", "q25_howrentinfoentered", "code"),
    ("survey_bacheloraveragerentamount", "q27_bachavgrent", "money"),
    ("survey_1bedroomaveragerentamount", "q27_bed1avgrent", "money"),
    ("survey_2bedroomsaveragerentamount", "q27_bed2avgrent", "money"),
    ("survey_3bedroomsaveragerentamount", "q27_bed3avgrent", "money"),
    ("survey_4bedroomsaveragerentamount", "q27_bed4avgrent", "money"),
    ("survey_question39aoptions", "q27_options", "code"),
    ("survey_rentgridisvalid", "rent_grid_is_valid", "flag"),
    ("survey_autostatus", "auto_status", "code"),
    ("survey_manualstatus", "manual_status", "code"),
    ("survey_removalreasonspermanently", "removalreasonspermanently", "text"),
    ("survey_removalreasonstemporarily", "removalreasonstemporarily", "text"),
    ("survey_sahenumerator", "enumerator", "text"),
    ("survey_provinceorstateid", "provinceid", "guid"),
    ("modifiedon", "modifiedon", "time"),
    ("modifiedbyyominame", "modifiedby", "text"),
    ("load_date_time", "load_date_time", "time"),
    )
)

# Extra card-table columns that the extract does not project.
CARD_EXTRA_COLUMNS: tuple[tuple[str, str], ...] = (
    ("createdon", "timestamp"),
    ("versionnumber", "bigint"),
)

# The projected columns that the extract removes before export.
DROPPED_OUTPUTS: tuple[str, ...] = ("cardidlookup", "owner")

# Columns that the two lookups add to each card, in output order.
LOOKUP_OUTPUTS: tuple[str, ...] = ("structid", "ownerlookup", "province")

# Two-digit statistical codes of the Canadian provinces and territories, keyed
# by their English names exactly as the province table spells them.
PROVINCE_CODES: tuple[tuple[str, str], ...] = (
    ("Newfoundland and Labrador", "10"),
    ("Prince Edward Island", "11"),
    ("Nova Scotia", "12"),
    ("New Brunswick", "13"),
    ("Quebec", "24"),
    ("Ontario", "35"),
    ("Manitoba", "46"),
    ("Saskatchewan", "47"),
    ("Alberta", "48"),
    ("British Columbia", "59"),
    ("Yukon", "60"),
    ("Northwest Territories", "61"),
    ("Nunavut", "62"),
)

# Bedroom types of the rent grid: (bedroom, units column, vacancies column,
# average-rent column), by extract name.
BEDROOMS: tuple[tuple[str, str, str, str], ...] = (
    ("bachelor", "q20_bachunit", "q24_vunitbach", "q27_bachavgrent"),
    ("1", "q20_bed1unit", "q24_vunit1bed", "q27_bed1avgrent"),
    ("2", "q20_bed2unit", "q24_vunit2bed", "q27_bed2avgrent"),
    ("3", "q20_bed3unit", "q24_vunit3bed", "q27_bed3avgrent"),
    ("4", "q20_bed4unit", "q24_vunit4bed", "q27_bed4avgrent"),
)

# Spark type names accepted for each role when a card table is checked.
ROLE_TYPES: dict[str, tuple[str, ...]] = {
    "guid": ("string",),
    "year": ("int",),
    "number": ("int",),
    "money": ("decimal(12,2)",),
    "text": ("string",),
    "time": ("timestamp",),
    "flag": ("boolean", "string"),
    "code": ("tinyint", "smallint", "int", "bigint", "string"),
    "key": ("tinyint", "smallint", "int", "bigint", "string"),
}


def columns_with_role(role: str) -> tuple[ColumnSpec, ...]:
    return tuple(c for c in CARD_COLUMNS if c.role == role)


FLAG_COLUMNS = columns_with_role("flag")
CODE_COLUMNS = columns_with_role("code")


def extract_columns() -> list[str]:
    """The 192 columns of the labelled extract, in output order."""
    kept = [c.output for c in CARD_COLUMNS if c.output not in DROPPED_OUTPUTS]
    return kept + list(LOOKUP_OUTPUTS)
