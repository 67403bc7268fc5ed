"""Fuzzy matching of addresses that tolerates abbreviations, typos and
reordered words.

An address is cleaned (lower case, punctuation removed, common street words
and directions written out in full) and split into its numbers and its
words.  Two addresses can match only when their first numbers (the civic
number) are the same; unit numbers and unit words are left out, since a
card may name a unit of the structure.  Their words are compared by the
Jaccard similarity of their sets of letter trigrams, each word padded at both
ends, so a typo costs only the trigrams around it and word order does not
matter.

Identical cleaned addresses are first reduced to one row, so a popular address
costs one comparison.  Addresses meet by civic number and are compared where they
meet, so that pairs are never shuffled: most differ too much by a 64-bit
signature of their trigrams, and only the others' sets are intersected.

Addresses without a number would all meet in one place.  They meet by prefix
filtering instead: every trigram has a global rank by rarity, and two sets with
Jaccard similarity of at least t must share one of the first ``n - ceil(t * n) +
1`` rarest trigrams of each set (n being the set's size).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardspark.functions.sql import text

# Abbreviations of street types, directions and unit words, in English and
# French, with the word each stands for.
ADDRESS_ABBREVIATIONS = {
    "st": "street", "str": "street", "ave": "avenue", "av": "avenue", "rd": "road", "dr": "drive",
    "blvd": "boulevard", "boul": "boulevard", "bd": "boulevard", "ct": "court", "crt": "court",
    "cres": "crescent", "cr": "crescent", "pl": "place", "ln": "lane", "terr": "terrace", "tce": "terrace",
    "hwy": "highway", "pkwy": "parkway", "sq": "square", "cir": "circle", "ch": "chemin", "rte": "route",
    "n": "north", "s": "south", "e": "east", "w": "west", "ne": "northeast", "nw": "northwest",
    "se": "southeast", "sw": "southwest", "apt": "apartment", "ste": "suite", "bldg": "building",
}

# Words that introduce a unit within a building; they are not compared.
UNIT_WORDS = ("unit", "apartment", "suite", "appartement", "bureau", "room", "floor")

DEFAULT_THRESHOLD = 0.5

_NUMBER = r"^[0-9]+[a-z]?$"


def _abbreviation_map() -> str:
    pairs = ", ".join(f"{text(k)}, {text(v)}" for k, v in sorted(ADDRESS_ABBREVIATIONS.items()))
    return f"map({pairs})"


def address_tokens(address: Column | str) -> Column:
    """Cleaned words of an address: lower case, anything but letters and
    digits turned into spaces, abbreviations written out."""
    c = F.col(address) if isinstance(address, str) else address
    cleaned = F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", " "))
    words = F.filter(F.split(cleaned, " "), lambda w: w != "")
    full = F.expr(_abbreviation_map())
    return F.transform(words, lambda w: F.coalesce(F.try_element_at(full, w), w))


def clean_address(address: str) -> Column:
    """The cleaned words of an address as one text; null stays null."""
    return F.array_join(address_tokens(address), " ")


def address_key(clean: str) -> Column:
    """The cleaned address's first number that does not follow a unit word (its
    civic number), or '' when it has none: the blocking key."""
    # Lookbehinds in place of a search through the words, which takes far longer.
    unit = rf"(?<![^ ])(?:{'|'.join(UNIT_WORDS)}) "
    return F.regexp_extract(clean, rf"(?<![^ ])(?<!{unit})([0-9]+[a-z]?)(?![^ ])", 1)


def word_grams(tokens: Column) -> Column:
    """The distinct padded letter trigrams of the address's words."""
    units = F.array(*[F.lit(u) for u in UNIT_WORDS])
    words = F.filter(tokens, lambda w: ~w.rlike(_NUMBER) & ~F.array_contains(units, w))
    padded = F.transform(words, lambda w: F.concat(F.lit("#"), w, F.lit("#")))
    grams = F.transform(
        padded,
        lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)),
    )
    return F.array_distinct(F.flatten(grams))


def distinct_addresses(df: DataFrame, clean: str) -> DataFrame:
    """Distinct cleaned addresses of ``df``: (clean, key, grams), one row per
    distinct cleaned text with at least one word trigram."""
    texts = df.where(F.col(clean).isNotNull()).select(F.col(clean).alias("clean")).distinct()
    return texts.select("clean", address_key("clean").alias("key"), word_grams(F.split("clean", " ")).alias("grams")).where(F.size("grams") > 0)


def cleaned_addresses(df: DataFrame, address: str) -> DataFrame:
    """``distinct_addresses`` of addresses that are not clean yet."""
    return distinct_addresses(df.select(clean_address(address).alias("clean")), "clean")


def _prefixes(addresses: DataFrame, ranks: DataFrame, threshold: float) -> DataFrame:
    """(clean, gram) for the rarest trigrams of each address that prefix
    filtering needs."""
    ranked = addresses.select("clean", F.explode("grams").alias("gram")).join(ranks, "gram")
    per_address = ranked.groupBy("clean").agg(F.array_sort(F.collect_list(F.struct("rank", "gram"))).alias("__r"))
    n = F.size("__r")
    keep = n - F.ceil(F.lit(threshold) * n) + 1
    return per_address.select("clean", F.explode(F.slice("__r", 1, keep)).alias("__g")).select("clean", F.col("__g.gram").alias("gram"))


def _meeting(left: DataFrame, right: DataFrame, threshold: float) -> list[DataFrame]:
    """Both sides with ``place``, where similar addresses meet, and the trigrams
    as ``codes`` with their number and signature."""
    # Three letters fit into one number; it shuffles smaller than a text or a hash.
    letters = [f"shiftleft(cast(ascii(substr(g, {i})) as bigint), {bits})" for i, bits in ((1, 42), (2, 21), (3, 0))]
    unnumbered = [side.where("key = ''") for side in (left, right)]
    # Trigrams rank by how many addresses hold them, rarest first; ties by text.
    grams = unnumbered[0].select("grams").unionByName(unnumbered[1].select("grams")).select(F.explode("grams").alias("gram"))
    ranks = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).select("gram", F.struct("n", "gram").alias("rank"))
    found = []
    for side, without in zip((left, right), unnumbered):
        prefixes = _prefixes(without, ranks, threshold).withColumnRenamed("gram", "place")
        placed = side.where("key <> ''").select("clean", "grams", F.concat(F.lit("number "), "key").alias("place")).unionByName(
            without.join(prefixes, "clean").select("clean", "grams", "place")
        )
        found.append(placed.selectExpr("clean", "place", f"transform(grams, g -> {' | '.join(letters)}) as codes").selectExpr(
            "*", "size(codes) as n", "aggregate(codes, 0L, (bits, c) -> bits | shiftleft(1L, cast(xxhash64(c) & 63 as int))) as bits"
        ))
    return found


def _similar_where_they_meet(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """``similar_addresses``, with a pair for every place where it meets."""
    l, r = (side.alias(name) for side, name in zip(_meeting(left, right, threshold), "lr"))
    # Every bit that only one address has is a trigram that the other lacks.
    most = "least(l.n - bit_count(l.bits & ~r.bits), r.n - bit_count(r.bits & ~l.bits))"
    common = "size(array_intersect(l.codes, r.codes))"
    similarity = "{0} / (l.n + r.n - {0})"
    near = [F.expr(similarity.format(x)) >= F.lit(threshold) for x in (most, common)]
    return l.join(r.hint("merge"), (F.col("l.place") == F.col("r.place")) & near[0] & near[1]).selectExpr(
        "l.clean as left_clean", "r.clean as right_clean", f"{similarity.format(common)} as similarity"
    )


def similar_addresses(left: DataFrame, right: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Pairs of cleaned addresses (from ``cleaned_addresses``) with equal
    civic numbers and word-trigram Jaccard similarity of at least ``threshold``:
    (left_clean, right_clean, similarity)."""
    return _similar_where_they_meet(left, right, threshold).distinct()


def most_similar_addresses(left: DataFrame, right: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """For each address of ``left`` the most similar one of ``right``, of several
    the least text, in the form of ``similar_addresses``.

    Nothing is more similar than the same trigrams, so addresses that have their
    like are matched by these, and only the others are compared."""
    trigrams = F.array_join(F.array_sort("grams"), "").alias("trigrams")  # three letters each
    same = right.groupBy("key", trigrams).agg(F.min("clean").alias("right_clean"))
    # Kept, since several steps below read it; the trigrams are cheaper to find again than to keep.
    found = left.select("clean", "key", trigrams).join(same, ["key", "trigrams"], "left").select("clean", "key", "right_clean").checkpoint()
    equal = found.where("right_clean is not null").selectExpr("clean as left_clean", "right_clean", "1D as similarity")
    unlike = found.where("right_clean is null").select("clean", "key", word_grams(F.split("clean", " ")).alias("grams"))
    others = _similar_where_they_meet(unlike, right, threshold)
    best = others.groupBy("left_clean").agg(F.min(F.struct((-F.col("similarity")).alias("__far"), "right_clean")).alias("__b"))
    return equal.unionByName(best.selectExpr("left_clean", "__b.right_clean", "-__b.__far as similarity"))
