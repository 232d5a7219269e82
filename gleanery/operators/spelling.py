"""Fuzzy matching by edit distance without comparing every pair of words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    explode,
    flatten,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    sequence,
    substr,
    transform,
    xxhash64,
)

from gleanery.operators.joins import lookup_join


def fuzzy_join(
    words: DataFrame,
    word_col: str,
    reference: DataFrame,
    reference_col: str,
    max_edits: int,
) -> DataFrame:
    """Join `words` to the `reference` rows within Levenshtein distance `max_edits`, adding the distance as `edits`.

    If a reference word is split into `max_edits + 1` segments, at least one segment is unchanged by the
    edits and shifted by at most `max_edits` positions. Joining on length and segment therefore
    finds every match (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012).
    """
    segments = sequence(lit(0), lit(max_edits))

    def hash_segment(
        text_col: str, length: Column, segment: Column, shift: Column | int = 0
    ) -> Column:
        start, end = (
            floor(boundary * length / (max_edits + 1)).cast("int")
            for boundary in (segment, segment + 1)
        )
        return xxhash64(
            length, segment, substr(text_col, start + shift + 1, end - start)
        )

    def build_probes(length_diff: Column, segment: Column) -> Column:
        # Some unchanged segment has at most one edit per segment before it and one per segment after it.
        segments_after = max_edits - segment
        shifts = sequence(
            greatest(-segment, length_diff - segments_after),
            least(segment, length_diff + segments_after),
        )
        return transform(
            shifts,
            lambda shift: hash_segment(
                word_col, F.length(word_col) - length_diff, segment, shift
            ),
        )

    length_diffs = sequence(lit(-max_edits), lit(max_edits))
    probes = transform(
        length_diffs,
        lambda diff: flatten(
            transform(segments, lambda segment: build_probes(diff, segment))
        ),
    )
    signatures = transform(
        segments,
        lambda segment: hash_segment(reference_col, F.length(reference_col), segment),
    )
    indexed = reference.withColumn("_signature", explode(signatures))
    probe_side = words.withColumn(
        "_signature", explode(array_distinct(flatten(probes)))
    )
    candidates = lookup_join(
        probe_side, indexed, ["_signature"], spread_by=[word_col], how="inner"
    ).drop("_signature")
    return (
        candidates.withColumn("edits", levenshtein(word_col, reference_col, max_edits))
        .where("edits >= 0")
        .distinct()
    )
