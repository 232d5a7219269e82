"""Quality filtering by a hashed n-gram likelihood ratio, with built-in functions only.

Tokens and pairs of tokens are hashed into a fixed number of buckets. One multinomial over the buckets is counted
on trusted documents and one on the whole raw corpus (Xie et al., "Data Selection for Language Models via
Importance Resampling", NeurIPS 2023). A document's score is the mean log ratio of the two over its n-grams: near
zero for ordinary text and well below for text made of what trusted documents avoid. A fixed threshold decides, so
a clean corpus loses nothing. Texts are read twice, once to count and once to score, and scoring has no shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gleanery.functions.expressions import constant, let
from gleanery.llm.text import has_word, split_lines, text_or_empty, split_words
from gleanery.operators.joins import lookup_join
from gleanery.operators.staging import prevent_pushdown

# A run of ASCII punctuation, or a run of anything else that is not white space.
_TOKEN = r"[^\s\p{Punct}]+|\p{Punct}+"
_SYMBOL = "[#*$%&|<>]"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document must keep, and the shape of the model.

    A document needs `min_words` words, at most `max_repeat_percent` of them in repeated passages, and a score of
    `min_score` or more. `prior_count` is added to each of the `buckets` of the trusted counts, and in proportion
    to the raw counts, so that a bucket with little evidence weighs little in a corpus of any size.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = -0.25
    buckets: int = 2**14
    prior_count: float = 5.0


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> list[float]:
    """Per bucket, the log of its probability in the `trusted` documents (`doc_id`) over that in all `docs`.

    Every row of `docs` counts, and repeated, null or unknown trusted ids change nothing. Without any trusted
    text all ratios are 0, which leaves the verdict to the other rules.
    """
    marks = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    marked = lookup_join(docs.select("doc_id", "text"), marks, ["doc_id"], [])
    tokenised = prevent_pushdown(
        marked.select("trusted", _tokenize(text_or_empty()).alias("tokens")), "tokens"
    )
    tokens = tokenised.select(
        "trusted", "tokens", posexplode("tokens").alias("place", "token")
    )
    following = get("tokens", col("place") + 1)
    pair = when(
        following.isNotNull(), _hash_bucket(rules.buckets, col("token"), following)
    )
    grams = tokens.select(
        "trusted",
        explode(array(_hash_bucket(rules.buckets, col("token")), pair)).alias("bucket"),
    )
    counts = (
        grams.where("bucket is not null")
        .groupBy("bucket")
        .agg(F.count("trusted"), F.count("*"))
        .collect()
    )

    ratios = [0.0] * rules.buckets
    trusted_share = sum(row[1] for row in counts) / max(
        1, sum(row[2] for row in counts)
    )
    for bucket, in_trusted, in_raw in counts:
        ratios[bucket] = math.log(
            (in_trusted + rules.prior_count)
            / (in_raw * trusted_share + rules.prior_count)
        )
    return ratios


def assess_quality(
    docs: DataFrame, log_ratios: Sequence[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """For each row of `docs` (`doc_id`, `text`): `doc_id`, the figures below, `base_failed`, `kept` and `score`.

    - `n_words` and `word_chars`: the words between ASCII white space, and the characters in them
    - `n_symbols`: the characters out of #*$%&|<>
    - `n_dup_lines`: lines with a word that equal an earlier line
    - `n_repeat_words`: words in a five-word window that the text has more than once

    `base_failed` says that the text is too short or too repetitive. Any other is `kept` if its score is high enough.
    A null text is an empty one: all its figures and its score are 0, and it fails. Each row is judged by its text
    alone, so null and repeated ids and other columns do not matter, and no rows give no rows.
    """
    return docs.select(
        "doc_id", inline(array(_assess_text(text_or_empty(), log_ratios, rules)))
    )


def drop_low_quality(
    docs: DataFrame, log_ratios: Sequence[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows, with all their columns, that `assess_quality` keeps."""
    text = text_or_empty()
    fails = let(
        split_words(text),
        lambda words: _fails_base_rules(
            size(words), _count_repeated_words(words), rules
        ),
    )
    return docs.where(~fails & (_score(text, log_ratios) >= rules.min_score))


def _assess_text(
    text: Column, log_ratios: Sequence[float], rules: QualityRules
) -> Column:
    def figures(words: Column) -> Column:
        worded_lines = F.filter(split_lines(text), has_word)
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(
                worded_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    def judged(found: Column, score: Column) -> Column:
        failed = _fails_base_rules(found["n_words"], found["n_repeat_words"], rules)
        kept = ~failed & (score >= rules.min_score)
        return (
            found.withField("base_failed", failed)
            .withField("kept", kept)
            .withField("score", score)
        )

    return let(
        let(split_words(text), figures),
        lambda found: let(_score(text, log_ratios), lambda s: judged(found, s)),
    )


def _fails_base_rules(words: Column, repeated: Column, rules: QualityRules) -> Column:
    return (words < rules.min_words) | (
        100 * repeated > rules.max_repeat_percent * words.cast("bigint")
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more, in O(n log n).

    Sorting numbers that hold a window's hash above its start brings suspects together cheaply. Only they are
    then sorted by their text, so a collision of hashes cannot change the count.
    """

    def window(start: Column) -> list[Column]:
        # Inside a lambda, fetching the words one by one is much faster than slicing the array.
        return [
            words[start],
            *[words[start + shift] for shift in range(1, _REPEAT_WINDOW)],
        ]

    def spelt_out(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    def covered(starts: Column) -> Column:
        steps = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW)),
        )
        return aggregate(steps, lit(0).cast("bigint"), lambda total, step: total + step)

    all_starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)
    packed = transform(
        all_starts,
        lambda start: shiftleft(F.hash(*window(start)).cast("bigint"), 32) + start,
    )
    suspects = transform(
        _keep_duplicates(packed, lambda value: shiftright(value, 32)), spelt_out
    )
    repeats = _keep_duplicates(suspects, lambda suspect: suspect["text"])
    return when(
        size(words) > _REPEAT_WINDOW, let(sort_array(repeats["start"]), covered)
    ).otherwise(0)


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their `key`, which leads their sort order, with another."""

    def beside_equal(ordered: Column) -> Column:
        def test(item: Column, i: Column) -> Column:
            return (key(item) == key(get(ordered, i - 1))) | (
                key(item) == key(get(ordered, i + 1))
            )

        return F.filter(ordered, test)

    return let(sort_array(items), beside_equal)


def _score(text: Column, log_ratios: Sequence[float]) -> Column:
    ratios = constant(list(log_ratios), "array<double>")

    def ratio(*tokens: Column) -> Column:
        return ratios[_hash_bucket(len(log_ratios), *tokens)]

    def mean_ratio(tokens: Column) -> Column:
        def ending_at(token: Column, i: Column) -> Column:
            return ratio(token) + when(
                i > 0, ratio(get(tokens, i - 1), token)
            ).otherwise(0.0)

        total = aggregate(
            transform(tokens, ending_at), lit(0.0), lambda so_far, term: so_far + term
        )
        return total / greatest(2 * size(tokens) - 1, lit(1))

    return let(_tokenize(text), mean_ratio)


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 0)


def _hash_bucket(buckets: int, *tokens: Column) -> Column:
    return pmod(F.hash(*tokens), lit(buckets))
