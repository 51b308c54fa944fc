"""I-Match fingerprints with randomised lexicons, using only built-in Spark functions.

The lexicon holds the terms whose inverse document frequency (IDF) is within a range: more frequent
terms do not distinguish texts, and rarer ones are mostly noise. A signature is the hash of a text's
sorted, distinct lexicon terms, so it is invariant to word order, repetition and out-of-range terms.
Any other edit changes it, so additional signatures are computed over random subsets of the lexicon
(Kolcz, Chowdhury and Alspector, 2004). Signatures over sparser subsets tolerate larger edits.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.operators.joins import MAX_BROADCAST_IDS, broadcast_if_small
from erario.session import checkpoint_to_shared_dir

TERM_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"
# By default, a lexicon term occurs in at most 1 in 10 documents and at least 1 in 10,000.
MIN_IDF = math.log(10)
MAX_IDF = math.log(10_000)
# A text counts as dominated by common terms if more than this share of its terms are below min IDF.
COMMON_TERM_SHARE_THRESHOLD = 0.75
# Each subset is sampled from a parent this many halvings denser, making sparse subsets very cheap.
HALVINGS_PER_TIER = 8
# Column metadata key for the share of the texts' terms that the lexicon covers.
COVERAGE = "coverage"


@dataclass(frozen=True)
class LexiconSubsets:
    """The full lexicon plus ``draws`` random subsets at each of ``halvings`` rates (1/2, 1/4, ...).

    A string has fewer than 2**30 terms, so the defaults downsample any text to single terms.
    """

    halvings: int = 32
    draws: int = 4
    seed: int = 0

    @property
    def depths(self) -> list[int]:
        """The number of times the lexicon is halved for each subset."""
        return [
            0,
            *(
                depth
                for depth in range(1, self.halvings + 1)
                for _ in range(self.draws)
            ),
        ]

    def parent(self, number: int) -> int:
        """Return the index of the subset that subset ``number`` is sampled from."""
        return max(number - HALVINGS_PER_TIER * self.draws, 0)

    def bit_patterns(self) -> list[tuple[int, int]]:
        """Return, per subset, a random bitmask and the pattern its masked term hashes must equal."""
        rng, patterns = random.Random(self.seed), [(0, 0)]
        for number, depth in enumerate(self.depths[1:], 1):
            mask, pattern = patterns[self.parent(number)]
            unused_bits = [1 << bit for bit in range(63) if not mask >> bit & 1]
            new_bits = sum(rng.sample(unused_bits, depth - mask.bit_count()))
            patterns.append((mask | new_bits, pattern | new_bits & rng.getrandbits(63)))
        return patterns


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` to a lambda argument so it is evaluated only once."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]


def _distinct_terms() -> Column:
    """Tokenize ``text`` into distinct lowercase alphanumeric terms."""
    tokens = F.split(F.lower(F.coalesce("text", F.lit(""))), TERM_SEPARATOR)
    return F.array_remove(F.array_distinct(tokens), "")


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("whole")


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts with their hashes, and their count. Only duplicates are shuffled."""
    texts = docs.select(_text_hash(), F.coalesce("text", F.lit("")).alias("text"))
    hash_counts = checkpoint_to_shared_dir(texts.groupBy("whole").count())
    duplicate_hashes = broadcast_if_small(
        hash_counts.filter("count > 1").select("whole"), MAX_BROADCAST_IDS
    )
    unique_df, duplicates_df = (
        texts.join(duplicate_hashes, "whole", how) for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(duplicates_df.distinct()), hash_counts.count()


def _explode_terms(texts: DataFrame) -> DataFrame:
    words = texts.select("whole", F.explode_outer(_distinct_terms()).alias("word"))
    return words.filter("word IS NOT NULL").select(
        "whole", F.xxhash64("word").alias("term")
    )


def _common_term_shares(texts: DataFrame, common_terms: DataFrame) -> DataFrame:
    """Return each text's number of ``terms`` and the ``share`` of them in ``common_terms``."""
    return (
        _explode_terms(texts)
        .join(common_terms, "term", "left")
        .groupBy("whole")
        .agg(
            F.count("*").alias("terms"),
            (F.count("count") / F.count("*")).alias("share"),
        )
    )


def _find_group_specific_terms(
    texts: DataFrame,
    total: int,
    common_terms: DataFrame,
    shares: DataFrame,
    min_idf: float,
) -> DataFrame:
    """Return the terms that are no longer common once texts dominated by common terms are excluded."""
    dominated = shares.filter(F.col("share") > COMMON_TERM_SHARE_THRESHOLD).select(
        "whole"
    )
    dominated = broadcast_if_small(dominated, MAX_BROADCAST_IDS)
    group_terms = _explode_terms(texts.join(dominated, "whole", "left_semi"))
    counts = (
        group_terms.groupBy("term")
        .agg(F.count("*").alias("within"))
        .join(common_terms, "term")
    )
    outside_count = F.col("count") - F.col("within")
    idf = F.log(F.try_divide(F.lit(total - dominated.count()), outside_count))
    return counts.filter((outside_count == 0) | (idf >= min_idf)).select(
        "term", "count"
    )


def build_idf_lexicon(
    docs: DataFrame, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF
) -> DataFrame:
    """Return the hash, as ``term``, of each term with an IDF between ``min_idf`` and ``max_idf``.

    IDF is ``ln(text count / document frequency)`` over deduplicated texts, treating null as empty.
    A large group of near-duplicates pushes almost all of its terms below ``min_idf``, so those that
    are not common among the remaining texts are included too. ``max_idf`` keeps the lexicon from
    growing with the corpus. The result has a broadcast hint if it is small enough, and otherwise
    needs a shuffle join. Its ``COVERAGE`` metadata affects only memory use, never results.
    """
    texts, total = _deduplicate_texts(docs)
    idf = F.log(F.lit(total) / F.col("count"))
    doc_freqs = checkpoint_to_shared_dir(
        _explode_terms(texts).groupBy("term").count().filter(idf <= max_idf)
    )
    common_terms = broadcast_if_small(
        doc_freqs.filter(idf < min_idf), MAX_BROADCAST_IDS
    )
    shares = checkpoint_to_shared_dir(_common_term_shares(texts, common_terms))
    in_range = doc_freqs.filter(idf >= min_idf)
    terms = in_range.unionByName(
        _find_group_specific_terms(texts, total, common_terms, shares, min_idf)
    )
    lexicon = broadcast_if_small(terms, MAX_BROADCAST_IDS)
    covered = lexicon.agg(F.sum("count")).first()[0]
    total_terms = shares.agg(F.sum("terms")).first()[0]
    return lexicon.select("term").withMetadata(
        "term", {COVERAGE: covered / total_terms if covered else 0}
    )


def _collect_lexicon_terms(
    terms: DataFrame, lexicon: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Collect all of each text's term hashes as ``own``, and those in the lexicon as ``terms``.

    Spark sorts all rows in a task to collect them into arrays. When the lexicon covers most terms,
    it is therefore cheaper to collect the out-of-lexicon terms and subtract them from ``own``.
    """
    has_high_coverage = lexicon.schema["term"].metadata.get(COVERAGE, 0) > 0.5
    term_to_collect = (
        F.nullif(F.col("hash"), F.col("term")) if has_high_coverage else F.col("term")
    )
    collected = (
        terms.join(lexicon.select("term"), F.col("hash") == F.col("term"), "left")
        .filter(term_to_collect.isNotNull() | F.expr("own IS NOT NULL OR hash IS NULL"))
        .groupBy(*keys)
        # Avoid ``first``, which would copy the whole array once per term.
        .agg(
            F.collect_set(term_to_collect).alias("terms"),
            F.get(F.collect_set("own"), 0).alias("own"),
        )
    )
    return (
        collected.withColumn("terms", F.array_except("own", "terms"))
        if has_high_coverage
        else collected
    )


def _compute_signatures(terms: Column, subsets: LexiconSubsets) -> Column:
    patterns = subsets.bit_patterns()
    tier_size = HALVINGS_PER_TIER * subsets.draws

    def sample_subset(number: int, prior_subsets: Column) -> Column:
        mask, pattern = patterns[number]
        parent_terms = prior_subsets[subsets.parent(number)]
        return F.filter(parent_terms, lambda term: term.bitwiseAND(mask) == pattern)

    def append_tier(start: int, prior_subsets: Column) -> Column:
        numbers = range(start, min(start + tier_size, len(patterns)))
        return F.concat(
            prior_subsets,
            F.array(*(sample_subset(number, prior_subsets) for number in numbers)),
        )

    term_subsets = F.array(terms)
    for start in range(1, len(patterns), max(tier_size, 1)):
        term_subsets = _evaluate_once(term_subsets, partial(append_tier, start))
    hashes = F.transform(
        term_subsets,
        lambda subset: F.when(F.size(subset) > 0, F.hex(F.xxhash64(subset))),
    )
    return F.array_join(hashes, ":", "")


def fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    subsets: LexiconSubsets = LexiconSubsets(),
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint`` (colon-separated signatures) of each full text.

    A signature is empty if the text has no term in that subset. A text with no lexicon terms falls
    back to all of its own terms. A text with no letters or digits is treated as a single term, so
    it matches only identical texts; null is treated as empty. Rows with the same keys and text are
    deduplicated, and null keys are kept. Other columns are ignored. Only hashes are shuffled, and
    no shuffle is needed if ``docs`` is partitioned by one of ``keys``.
    """

    def to_term_structs(hashes: Column) -> Column:
        """Build one struct per term hash; the first also holds the full array as ``own``."""
        return F.transform(
            hashes,
            lambda x, i: F.struct(x.alias("hash"), F.when(i == 0, hashes).alias("own")),
        )

    key_aliases = [f"key_{i}" for i in range(len(keys))]
    hashes = F.transform(_distinct_terms(), lambda word: F.xxhash64(word))
    terms = (
        docs.select(*keys, "text")
        .toDF(*key_aliases, "text")
        .withColumn("whole", _text_hash())
        .select(
            *key_aliases,
            "whole",
            F.inline_outer(_evaluate_once(hashes, to_term_structs)),
        )
    )
    collected = _collect_lexicon_terms(terms, lexicon, [*key_aliases, "whole"])
    lexicon_terms = F.when(F.size("terms") > 0, F.col("terms"))
    signature_terms = F.sort_array(F.coalesce(lexicon_terms, "own", F.array("whole")))
    return collected.select(
        *key_aliases, _compute_signatures(signature_terms, subsets)
    ).toDF(*keys, "fingerprint")


def fingerprint_similarity(
    left: Column | str, right: Column | str, subsets: LexiconSubsets = LexiconSubsets()
) -> Column:
    """Return the weighted share (0 to 1) of matching signatures, ignoring those empty on both sides.

    Each halving doubles a subset's weight, so that long texts do not score lower than short ones
    with the same proportion of edits. Weights are capped at the depth where a subset holds about
    one term of the two texts, so no single term dominates. Returns null if either input is null.
    """
    signatures = (F.split(F.rtrim(side, F.lit(":")), ":") for side in (left, right))
    matches = F.zip_with(
        *signatures, lambda a, b: F.when((a != "") | (b != ""), a.eqNullSafe(b))
    )
    depths = F.lit(subsets.depths)
    comparisons = F.transform(
        matches,
        lambda is_match, i: F.struct(is_match.alias("same"), depths[i].alias("depth")),
    )

    def compute_match_ratio(compared: Column) -> Column:
        def add_weight(total: Column, x: Column) -> Column:
            return total + 2 ** F.least(
                x["depth"], F.size(compared) / max(subsets.draws, 1)
            )

        matched = F.filter(compared, lambda x: x["same"])
        return F.try_divide(
            *(
                F.aggregate(items, F.lit(0.0), add_weight)
                for items in (matched, compared)
            )
        )

    return _evaluate_once(
        F.filter(comparisons, lambda x: x["same"].isNotNull()), compute_match_ratio
    )
