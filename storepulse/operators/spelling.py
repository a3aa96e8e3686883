"""Fuzzy-match unknown city names to the closest spelling in the dictionary.

Blocking avoids a cross join. Each dictionary name is split into ``NUM_SEGMENTS`` segments. Two
edits affect at most two segments, leaving three substrings unchanged: the prefix, the middle and
the suffix. The prefix keeps its offset from the start, the suffix keeps its offset from the end,
and the middle shifts by at most one character. These substrings are hashed into join keys, so any
two names within two edits share a key. Edit distance is computed only for those candidate pairs.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.operators.skew import lookup_join
from storepulse.session import written

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 5


def suggest_city_names(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each unknown lowercased name with its request count and best match within two edits.

    Ties are broken by choosing the smallest name in code point order.
    """
    known = cities.select(F.lower("city").alias("suggestion")).distinct()
    unknown = written(
        requests.filter(F.col("city").isNotNull())
        .groupBy(F.lower("city").alias("requested_name"))
        .agg(F.count("*").alias("requests"))
        .join(known, F.col("requested_name") == F.col("suggestion"), "left_anti"),
        "unknown-names",
    )
    probes = _with_signatures(
        unknown.select("requested_name"), "requested_name", [-1, 0, 1]
    )
    index = _with_signatures(known, "suggestion", [0])

    distance = F.levenshtein("requested_name", "suggestion", MAX_EDIT_DISTANCE)
    best_matches = (
        lookup_join(probes, index, ["signature"])
        .select(
            "requested_name",
            F.struct(distance.alias("edits"), "suggestion").alias("match"),
        )
        .groupBy("requested_name")
        .agg(F.min(F.when(F.col("match.edits") >= 0, F.col("match"))).alias("match"))
    )
    return unknown.join(best_matches, "requested_name", "left").select(
        "requested_name", "requests", "match.suggestion", "match.edits"
    )


def _with_signatures(
    names: DataFrame, column: str, length_deltas: list[int]
) -> DataFrame:
    """Generate one ``signature`` per pair of edited segments and combination of length changes."""
    edit_patterns = [
        [*pair, *deltas]
        for pair in combinations(range(NUM_SEGMENTS), 2)
        for deltas in product(length_deltas, repeat=2)
    ]
    pattern_array = F.from_json(F.lit(str(edit_patterns)), "ARRAY<ARRAY<INT>>")
    first, second, first_delta, second_delta = (F.col("guess")[i] for i in range(4))
    name = F.col(column)
    length = F.length(name) - first_delta - second_delta

    def extract_segments(
        from_segment: Column, to_segment: Column, offset: Column
    ) -> Column:
        start, end = (
            (segment * length / NUM_SEGMENTS).cast("int")
            for segment in (from_segment, to_segment)
        )
        return F.substring(name, start + offset + 1, end - start)

    signature = F.xxhash64(
        length,
        first,
        second,
        extract_segments(F.lit(0), first, F.lit(0)),
        extract_segments(first + 1, second, first_delta),
        extract_segments(second + 1, F.lit(NUM_SEGMENTS), first_delta + second_delta),
    )
    return names.withColumn("guess", F.explode(pattern_array)).select(
        name, signature.alias("signature")
    )
