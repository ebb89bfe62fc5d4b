"""I-Match document fingerprints with lexicon randomization (Chowdhury et al., 2002; Kołcz et al., 2004).

The primary lexicon contains the terms within an IDF range: neither too common nor too rare in the corpus. A
fingerprint holds a hash of a document's sorted distinct lexicon terms, plus one for each of several random subsets of
the lexicon. An edit changes only the hashes of subsets containing an edited term. Only built-in functions are used.

Terms outside the IDF range form a secondary lexicon, a fallback for texts with too few primary terms. A large group
of near-duplicates needs this fallback, because the group itself makes all its terms common.
"""

import math
import random
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.arrays import let
from ledgercast.llm.frames import (
    broadcast_if_small,
    identity,
    materialize,
    unique_name,
    text_or_empty,
)

# The fraction of the lexicon in each subset. Large subsets tolerate a few edits and rarely match by chance;
# small ones still distinguish documents with substantial overlap from unrelated ones.
SUBSET_FRACTIONS = (
    (2 / 3,) * 4 + (1 / 8,) * 4 + (1 / 32,) * 8 + (1 / 128,) * 16 + (1 / 512,) * 16
)

_PRIME = 2**31 - 1
_GROUP_SIZE = 8

# (lower, upper) limits on a text's fraction of higher-priority terms. All fallback terms of a class are used at or below
# the lower limit, and none at or above the upper. Rare terms have the lowest priority, as they are often misspellings.
_COMMON_LIMITS = (1 / 4, 1 / 2)
_RARE_LIMITS = (1 / 8, 1 / 4)

# A predicate that tests whether a term code belongs to a subset.
Subset = Callable[[Column], Column]


def _extract_terms() -> Column:
    """Extract the distinct lowercase alphanumeric tokens from ``text``."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(10), max_idf: float = math.log(2000)
) -> DataFrame:
    """Return the hash, as ``term``, of each term whose IDF is at most ``max_idf``.

    IDF is ``log(texts / texts with the term)`` over deduplicated texts. Terms below ``min_idf`` are flagged ``common``.
    """
    texts = docs.select(text_or_empty().alias("text"))
    n_texts = texts.select(F.xxhash64("text")).distinct().count()
    doc_freqs = (
        texts.distinct()
        .select(F.explode(_extract_terms()).alias("term"))
        .groupBy(F.xxhash64("term").alias("term"))
        .count()
    )
    idf = F.log(n_texts / F.col("count"))
    return materialize(
        doc_freqs.filter(idf <= max_idf).select(
            "term", (idf < min_idf).alias("common")
        ),
        "lexicon",
    )


def compute_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    fractions: Sequence[float] = SUBSET_FRACTIONS,
    seed: int = 0,
) -> DataFrame:
    """Replace ``text`` with ``fingerprint``: one hash for the full lexicon, followed by one per subset.

    A text falls back on common terms if they outnumber its primary terms, and on rare terms if it has little else.
    A subset containing none of the text's terms yields null. A text with no terms, such as a null or empty one,
    is hashed in full instead, so it matches only exact duplicates. Null and duplicate ids do not affect the result.
    """
    rng = random.Random(seed)
    subsets = [_random_subset(rng, fraction) for fraction in fractions]
    groups = [
        subsets[start : start + _GROUP_SIZE]
        for start in range(0, len(subsets), _GROUP_SIZE)
    ]
    flags = [1 << 31 + index % 32 for index in range(len(groups))]

    # The high bits of a term's code are a bitmask of the groups containing it, so small subsets need not scan every term.
    code = F.pmod("term", F.lit(_PRIME))
    group_bits = [
        F.when(reduce(or_, [in_subset(code) for in_subset in group]), flag).otherwise(0)
        for group, flag in zip(groups, flags)
    ]
    encoded_lexicon = broadcast_if_small(lexicon).withColumn(
        "code", reduce(lambda acc, flag: acc.bitwiseOR(flag), group_bits, code)
    )

    # Expressions selected alongside an explode are evaluated once per term, so hash the text in an earlier projection.
    keys = identity(text_or_empty())
    passthrough = F.struct(docs.colRegex("`(?!text$).*`")).alias("row")
    keyed_docs = docs.select(
        passthrough,
        *[key.alias(name) for name, key in keys.items()],
        _extract_terms().alias("words")
    )
    terms = keyed_docs.select(
        "row", *keys, F.posexplode_outer("words").alias("place", "word")
    )
    is_first = F.coalesce("place", F.lit(0)) == 0

    # Attach the passthrough columns to a row's first term only. Terms are partially aggregated before the shuffle.
    joined_terms = terms.withColumn("term", F.xxhash64("word")).join(
        encoded_lexicon, "term", "left"
    )
    term_code = F.when(F.isnotnull("word"), F.coalesce("code", code)).alias("code")
    joined_terms = joined_terms.select(
        *keys, term_code, "common", F.when(is_first, F.col("row")).alias("row")
    )
    base_code = F.col("code").bitwiseAND(_PRIME).cast("int")
    terms_by_doc = joined_terms.groupBy(*keys).agg(
        F.collect_set(F.when(~F.col("common"), F.col("code"))).alias("codes"),
        F.collect_set(F.when(F.col("common"), base_code)).alias("common"),
        F.collect_set(F.when(F.isnull("common"), base_code)).alias("rare"),
        F.collect_list("row").alias("rows"),
    )
    common = _select_fallback_terms(F.col("common"), F.size("codes"), *_COMMON_LIMITS)
    rare = _select_fallback_terms(
        F.col("rare"), F.size("codes") + F.size("common"), *_RARE_LIMITS
    )
    fallback_codes = F.transform(
        F.concat(common, rare),
        lambda code: code.cast("bigint").bitwiseOR(reduce(or_, flags, 0)),
    )

    def hash_group(codes: Column, group: list[Subset], flag: int) -> Column:
        flagged = F.filter(codes, lambda code: code.bitwiseAND(flag) > 0)
        return let(
            flagged,
            lambda group_codes: F.array(
                *[
                    let(F.filter(group_codes, in_subset), _hash_terms)
                    for in_subset in group
                ]
            ),
        )

    def build_fingerprint(codes: Column) -> Column:
        full_hash = F.array(F.coalesce(_hash_terms(codes), "variant"))
        return F.concat(
            full_hash,
            *[hash_group(codes, group, flag) for group, flag in zip(groups, flags)]
        )

    temp_name = unique_name()
    fingerprint = let(
        F.sort_array(F.concat("codes", fallback_codes)), build_fingerprint
    )
    fingerprinted = terms_by_doc.select("rows", fingerprint.alias(temp_name)).select(
        F.inline("rows"), temp_name
    )
    return fingerprinted.withColumn("fingerprint", F.col(temp_name)).drop(temp_name)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching hashes, from 0 to 1, over the subsets in which either text has a term."""
    matches = F.zip_with(
        left, right, lambda a, b: F.when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b))
    )
    return let(
        F.array_compact(matches),
        lambda non_null: F.size(F.array_remove(non_null, False)) / F.size(non_null),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as colon-separated hexadecimal hashes."""
    return F.array_join(
        F.transform(fingerprint, lambda value: F.lower(F.hex(value))), ":", ""
    )


def _select_fallback_terms(
    codes: Column, n_preferred: Column, lower: float, upper: float
) -> Column:
    """Select secondary-lexicon codes to supplement a text's ``n_preferred`` more informative terms.

    The selected fraction changes linearly, because a hard threshold would separate near-duplicates on either side of it.
    """
    fraction = (upper - n_preferred / (n_preferred + F.size(codes))) / (upper - lower)
    return F.filter(codes, lambda code: code < fraction * _PRIME)


def _random_subset(rng: random.Random, fraction: float) -> Subset:
    multiplier = rng.randrange(1, _PRIME)
    offset = rng.randrange(_PRIME)
    return lambda code: (code.bitwiseAND(_PRIME) * multiplier + offset) % _PRIME < int(
        fraction * _PRIME
    )


def _hash_terms(codes: Column) -> Column:
    return F.when(F.size(codes) > 0, F.xxhash64(codes))
