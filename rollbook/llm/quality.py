"""Quality rules as a ledger of failure bits, in built-in functions alone.

The texts are read once, without a shuffle, into one small row each: the measurements and a bit for every
rule that failed. A policy is a mask over those bits. So another policy, or the effect of leaving out a
rule, is computed from the stored ledger without reading any text again.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.sharing import ColumnTransform, once
from rollbook.llm.words import WORD_PATTERN

# When each rule fails. Its place is its bit in stored ledgers, so new rules go at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "mostly_repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "mostly_capitals": "100 * n_capitals > 60 * n_letters",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines AND n_lines > 2",
    "many_cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines AND n_lines > 2",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "some_repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "too_many_words": "n_words > 100000",
}

_SYMBOLS = "#*$%&|<>"
_BULLET_LINE = r"^\s*[-*•‣◦▪]\s"
_PHRASE_WORDS = 3


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document. A published version never changes."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(map(_rule_bitmask, set(self.rules)))

    def accepts(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


MINIMAL = Policy("minimal-1", ("too_few_words", "repeated_phrases"))
STANDARD = Policy(
    "standard-1",
    (
        *MINIMAL.rules,
        "many_symbols",
        "odd_word_length",
        "mostly_repeated_lines",
        "few_letters",
        "mostly_capitals",
        "mostly_bullets",
        "many_cut_off_lines",
        "broken_encoding",
    ),
)
STRICT = Policy(
    "strict-1",
    (*STANDARD.rules, "some_repeated_lines", "some_repeated_phrases", "too_many_words"),
)
POLICIES = (MINIMAL, STANDARD, STRICT)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """For each row of ``doc_id`` and ``text``: its measurements and ``failure_bits``.

    Every text is measured whole, by code point and with case. A null text measures like an empty one:
    all zeros, and too few words. Null and repeated ids are passed on, other columns are left out, and no
    rows give no rows.
    """
    return _with_rule_results(docs, F.col("doc_id"))


def with_verdict(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add whether the policy has ``kept`` each row, its version as ``policy``, and the ``reasons`` if not."""
    bits = F.col("failure_bits")
    reasons = F.concat_ws(
        ",",
        *(
            F.when(bits.bitwiseAND(_rule_bitmask(rule)) != 0, rule)
            for rule in policy.rules
        ),
    )
    return ledger.withColumns(
        {
            "kept": policy.accepts(bits),
            "policy": F.lit(policy.version),
            "reasons": reasons,
        }
    )


def filter_accepted(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The rows whose ledger entry the policy accepts, unchanged, in the same pass that makes the entries."""
    entries = _with_rule_results(docs, F.struct("*").alias("row"))
    return entries.filter(policy.accepts(F.col("failure_bits"))).select("row.*")


def compute_ablations(
    ledger: DataFrame, policies: Iterable[Policy] = POLICIES
) -> DataFrame:
    """For each rule of each policy: what the policy keeps, what fails the rule, and what only it rejects.

    The ledger first shrinks to one row per pattern of bits. An empty ledger gives an empty result.
    """
    patterns = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    trials = [
        F.struct(*map(F.lit, (policy.version, rule, policy.mask, _rule_bitmask(rule))))
        for policy in policies
        for rule in policy.rules
    ]
    trial_type = (
        "array<struct<policy: string, rule: string, mask: bigint, bit: bigint>>"
    )
    failed = F.col("failure_bits").bitwiseAND(F.col("mask"))
    cases = {
        "kept": failed == 0,
        "failed": failed.bitwiseAND(F.col("bit")) != 0,
        "rescued": failed == F.col("bit"),
    }
    sums = (
        F.sum(F.when(case, F.col(unit)).otherwise(0)).alias(f"{name}_{unit}")
        for name, case in cases.items()
        for unit in ("docs", "words")
    )
    return (
        patterns.select("*", F.inline(F.array(*trials).cast(trial_type)))
        .groupBy("policy", "rule")
        .agg(*sums)
    )


def _rule_bitmask(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def _with_rule_results(docs: DataFrame, carried: Column) -> DataFrame:
    # A generator keeps the optimizer from copying the measuring into every rule and filter.
    measured = docs.select(
        carried,
        F.inline(
            F.array(once(F.coalesce("text", F.lit("")), _parts, _compute_text_metrics))
        ),
    )
    failures = (
        F.when(F.expr(fails), _rule_bitmask(rule)).otherwise(0)
        for rule, fails in RULES.items()
    )
    return measured.withColumn("failure_bits", sum(failures, F.lit(0).cast("long")))


def _parts(text: Column) -> Column:
    return F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Counting kinds of characters is cheap in the few that are left without the commonest.
        F.regexp_replace(text, r"[\p{Ll}\s]+", "").alias("rare"),
    )


def _compute_text_metrics(parts: Column) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    rare = parts["rare"]

    def rare_characters(kind: str) -> Column:
        return F.length(rare) - F.length(F.regexp_replace(rare, f"[{kind}]+", ""))

    def is_cut_off(line: Column) -> Column:
        return F.rtrim(line, F.lit(" \t\r")).endswith("...") | F.rtrim(
            line, F.lit(" \t\r")
        ).endswith("…")

    def measured(word_chars: Column) -> Column:
        figures = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": rare_characters(_SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_phrase_words(words),
            "n_lines": F.size(lines),
            "n_letters": word_chars - rare_characters(r"^\p{L}\p{M}"),
            "n_capitals": rare_characters(r"\p{Lu}"),
            "n_broken_chars": rare_characters(r"\p{Cc}\uFFFD"),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, is_cut_off)),
        }
        return F.struct(
            *(figure.cast("long").alias(name) for name, figure in figures.items())
        )

    return once(F.length(F.concat_ws("", words)), measured)


def _count_repeated_phrase_words(words: Column) -> Column:
    """How many words lie in a phrase of three that occurs more than once.

    Sorting numbers, each a phrase's hash above its position, finds the few phrases that may repeat.
    Only those are then compared as text.
    """

    def hashed(start: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(*(words[start + step] for step in range(_PHRASE_WORDS))), 32
            )
            + start
        )

    def spelled(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, _PHRASE_WORDS)).alias("text"),
            start.alias("start"),
        )

    def covered(phrase: Column) -> Column:
        return F.sequence(phrase["start"], phrase["start"] + _PHRASE_WORDS - 1)

    keys = F.transform(F.sequence(F.lit(0), F.size(words) - _PHRASE_WORDS), hashed)
    suspects = F.transform(
        _find_duplicates_by_key(keys, lambda key: F.shiftright(key, 32)), spelled
    )
    positions = F.flatten(
        F.transform(
            _find_duplicates_by_key(suspects, lambda phrase: phrase["text"]), covered
        )
    )
    return F.when(
        F.size(words) > _PHRASE_WORDS, F.size(F.array_distinct(positions))
    ).otherwise(0)


def _find_duplicates_by_key(items: Column, key: ColumnTransform) -> Column:
    """The items that share with another the ``key`` by which they sort first."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: (key(item) == key(F.get(ordered, at - 1)))
            | (key(item) == key(F.get(ordered, at + 1))),
        )

    return once(F.sort_array(items), with_equal_neighbour)
