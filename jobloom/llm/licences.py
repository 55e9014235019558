"""Detect licence texts and notices using the Dice coefficient over sets of word bigrams.

A notice is usually a small part of its document, so each template is compared with passages of
similar length. Size bounds prune the search: to reach a coefficient t with a template of n bigrams,
a passage can have at most n * (2 - t) / t bigrams and must share at least n * t / (2 - t). The whole
document needs the same overlap, which rules out most templates before any passage is extracted.

Related licences differ by a word or two, such as a version or "NoDerivatives", which barely affects
the coefficient, so a passage must also contain the template's name. Matching runs entirely in
Spark SQL, without a shuffle.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from math import ceil, floor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    arrays_overlap,
    exists,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from jobloom.functions.columns import evaluate_once
from jobloom.llm.corpus import id_column, text_column
from jobloom.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES, Template

# Templates are embedded in the query plan, so their total length is capped.
MAX_TEMPLATE_CHARS = 4_000_000

# Captures a word, or a version number without its "v" or "version" prefix and trailing ".0".
_WORD_PATTERN = (
    r"(?:v(?:ersion)?[.\s]*+(?=\d))?(\p{L}++|\d++(?:\.(?!0\b)\d++)?)(?:\.0\b)?"
)

# Spelling variants mapped to their canonical forms.
_VARIANTS = {
    "licenc": "licens",
    "released under": "licensed under",
    "distributed under": "licensed under",
    "gplv": "gpl v",
    "non-commercial": "noncommercial",
    "share alike": "sharealike",
    "noderivs": "noderivatives",
}

_CATALOGUE_SCHEMA = (
    "array<struct<licence: string, bigrams: array<long>, name: array<long>, probes: array<long>, "
    "needed: int, reach: int, length: int, name_at: int>>"
)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template | tuple] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect licences in each (`doc_id`, `text`) row and return (`doc_id`, `matches`).

    A match has the `licence`, a `dice` coefficient of at least `threshold`, and the passage's
    `start` and `stop` offsets in the normalised words. Each template contributes its best passage.
    Licences rank above a bare "all rights reserved", then by shared minus differing bigrams, with
    ties broken by position and licence name. Matches that overlap a higher-ranked one are dropped,
    so a text does not also match related licences or a notice that it quotes.

    Matching ignores case, punctuation, whitespace and spelling `_VARIANTS`. Null and empty texts
    have no matches, and long texts are not truncated. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    entries = _build_catalogue(
        docs.sparkSession, [Template(*fields) for fields in templates], threshold
    )

    def is_candidate(template: Column) -> Column:
        return (
            (size("distinct") >= template["needed"])
            & arrays_overlap("probes", template["probes"])
            & (
                size(array_intersect("distinct", template["bigrams"]))
                >= template["needed"]
            )
        )

    candidates = F.filter(_typed_literal(entries, _CATALOGUE_SCHEMA), is_candidate)
    scored = transform(
        candidates,
        lambda x: when(x["name_at"] >= 0, _match_full_text(x)).otherwise(
            _match_notice(x)
        ),
    )
    accepted = transform(
        F.filter(scored, lambda x: x["dice"] >= threshold), lambda x: x["match"]
    )
    has_probe_hit = size("probes") > 0
    ranked = when(has_probe_hit, sort_array(accepted, asc=False)).otherwise(array())
    scanned = (
        docs.select(
            id_column(), evaluate_once(_hash_bigrams(text_column())).alias("bigrams")
        )
        .withColumn(
            "probes",
            evaluate_once(_filter_bigrams(entry["probes"] for entry in entries)),
        )
        .withColumn(
            "distinct", evaluate_once(when(has_probe_hit, array_distinct("bigrams")))
        )
        .select("doc_id", evaluate_once(ranked).alias("ranked"))
    )

    def has_no_prior_overlap(match: Column, index: Column) -> Column:
        return ~exists(
            F.slice("ranked", 1, index),
            lambda prior: (prior["start"] < match["stop"])
            & (match["start"] < prior["stop"]),
        )

    matches = transform(
        F.filter("ranked", has_no_prior_overlap),
        lambda match: struct(
            *(match[n].alias(n) for n in ("licence", "dice", "start", "stop"))
        ),
    )
    return scanned.select("doc_id", evaluate_once(matches).alias("matches"))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how often `body` references it."""
    return transform(array(value), body)[0]


def _hash_bigrams(text: Column) -> Column:
    """Normalise `text` and return the hashes of its word bigrams, in order."""
    normalised = lower(text)
    for variant, canonical in _VARIANTS.items():
        normalised = replace(normalised, lit(variant), lit(canonical))
    return _bind(
        regexp_extract_all(normalised, lit(_WORD_PATTERN), 1),
        lambda words: transform(
            F.slice(words, 2, size(words)), lambda word, pos: xxhash64(words[pos], word)
        ),
    )


def _filter_bigrams(groups: Iterable[list[int]]) -> Column:
    """Return the row's distinct `bigrams` that appear in any of `groups`.

    The filter is built as a SQL string so that the long IN list takes a single JVM call.
    """
    in_list = (
        ", ".join(f"{bigram}L" for bigram in sorted(set().union(*groups))) or "NULL"
    )
    return array_distinct(expr(f"filter(bigrams, bigram -> bigram IN ({in_list}))"))


def _build_catalogue(
    spark: SparkSession, templates: Sequence[Template], threshold: float
) -> list[dict]:
    """Build `_CATALOGUE_SCHEMA` entries, normalising templates the same way as documents.

    Every match contains at least one of its template's `probes`. A named template uses the rarest
    bigram of its name. An unnamed one uses prefix filtering: enough of its rarest bigrams that the
    rest cannot reach the minimum overlap, `needed`.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"templates may hold {MAX_TEMPLATE_CHARS} characters in all")
    texts = _typed_literal(
        [text for template in templates for text in template[1:3]], "array<string>"
    )
    hashed = (
        spark.range(1, numPartitions=1)
        .select(transform(texts, _hash_bigrams))
        .first()[0]
    )
    counts = Counter(bigram for bigrams in hashed for bigram in bigrams)
    entries = []
    for template, bigrams, name in zip(templates, hashed[::2], hashed[1::2]):
        distinct = sorted(dict.fromkeys(bigrams), key=counts.get)
        if not set(name) <= set(distinct) or (template.whole and not name):
            raise ValueError(f"a template of {template.licence} does not hold its name")
        min_overlap = ceil(len(distinct) * threshold / (2 - threshold) - 1e-9)
        entries.append(
            {
                "licence": template.licence,
                "bigrams": distinct,
                "name": name,
                "probes": sorted(name, key=counts.get)[:1]
                or distinct[: len(distinct) - min_overlap + 1],
                "needed": min_overlap,
                "reach": floor(len(bigrams) * (2 - threshold) / threshold + 1e-9),
                "length": len(bigrams),
                "name_at": bigrams.index(name[0]) if template.whole else -1,
            }
        )
    return entries


def _typed_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _score_passage(template: Column, start: Column, last: Column) -> Column:
    """Return a passage's (`dice`, `match`) struct. `dice` is 0 if the template's name is missing."""

    def score(passage: Column) -> Column:
        overlap = size(array_intersect(passage, template["bigrams"]))
        total_size = size(passage) + size(template["bigrams"])
        has_name = size(array_except(template["name"], passage)) == 0
        dice = when(has_name, 2 * overlap / total_size).otherwise(0.0).alias("dice")
        match = struct(
            (template["licence"] != ALL_RIGHTS_RESERVED).alias("grants"),
            (3 * overlap - total_size).alias("evidence"),
            (-start).alias("earliness"),
            template["licence"].alias("licence"),
            dice,
            start.alias("start"),
            (last + 2).alias("stop"),
        )
        return struct(dice, match.alias("match"))

    return _bind(array_distinct(F.slice("bigrams", start + 1, last - start + 1)), score)


def _places(predicate: Callable[[Column, Column], Column]) -> Column:
    """Return the positions in the row's `bigrams` where `predicate(bigram, position)` is true."""
    return array_compact(
        transform("bigrams", lambda bigram, pos: when(predicate(bigram, pos), pos))
    )


def _match_full_text(template: Column) -> Column:
    """Return the best template-length passage aligned on an occurrence of the template's name."""
    name = template["name"]

    def score_at(name_pos: Column) -> Column:
        start = name_pos - template["name_at"]
        stop = least(start + template["length"], size("bigrams"))
        return _score_passage(template, greatest(start, lit(0)), stop - 1)

    def is_name_start(bigram: Column, pos: Column) -> Column:
        return (bigram == name[0]) & (F.slice("bigrams", pos + 1, size(name)) == name)

    return array_max(transform(_places(is_name_start), score_at))


def _match_notice(template: Column) -> Column:
    """Return the best passage within the size bounds that starts and ends with shared bigrams.

    Adding an adjacent shared bigram never lowers the coefficient, so only maximal passages, which
    cannot be extended that way, are scored.
    """
    template_bigrams = template["bigrams"]
    min_overlap = template["needed"]
    max_length = template["reach"]
    hits = _places(lambda bigram, _: array_contains(template_bigrams, bigram))

    def find_best_passage(positions: Column) -> Column:
        def find_best_from(start: Column, start_idx: Column) -> Column:
            def is_maximal(last: Column, offset: Column) -> Column:
                extends_left = get(positions, start_idx - 1).eqNullSafe(start - 1)
                extends_right = get(
                    positions, start_idx + min_overlap + offset
                ).eqNullSafe(last + 1)
                length = last - start + 1
                return (length == max_length) | (
                    (length < max_length) & ~extends_left & ~extends_right
                )

            ends = F.filter(
                F.slice(
                    positions, start_idx + min_overlap, max_length - min_overlap + 1
                ),
                is_maximal,
            )
            return array_max(
                transform(ends, lambda last: _score_passage(template, start, last))
            )

        return array_max(transform(positions, find_best_from))

    return _bind(hits, find_best_passage)
