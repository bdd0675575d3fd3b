"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import literal, true_condition_names, is_in, named_struct
from riskloom.llm.columns import TEXT, with_struct_fields
from riskloom.llm.stop_words import STOP_WORDS

_WORD = literal(r"[^\x20\x09-\x0D]+")
_SYMBOL = literal("[#*$%&|<>]")
_CAPITALS = literal(r"\p{Lu}+")
_BULLET_LINE = literal(r"^\s*[-*•‣◦]\s")
_ELLIPSIS_LINE = "endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')"


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count, or on its ratio to the count `per`. A zero denominator always passes."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, counts: str) -> str:
        value = (
            f"try_divide({counts}.{self.count}, {counts}.{self.per})"
            if self.per
            else f"{counts}.{self.count}"
        )
        return f"{value} < {literal(self.least)} OR {value} > {literal(self.most)}"


BASE_RULES = (
    Rule("too_few_words", "n_words", least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=3, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.25),
    Rule("capitals", "n_capitals", per="word_chars", most=0.4),
    Rule("few_stop_words", "n_stop_words", per="n_words", least=0.04),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.7),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.5),
)


def _let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in `body`. Unlike an alias, `value` is evaluated once wherever the optimiser moves it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _count_repeated_words(words: str) -> str:
    """Build a SQL expression that counts the words covered by a repeated trigram.

    Sorting makes equal trigrams adjacent. All trigrams are first sorted as integer keys (hash in the high
    bits, position in the low bits), and only those with a duplicate hash are sorted again by text.
    """
    packed_key = f"shiftleft(xxhash64({words}[at], {words}[at + 1], third), 32) | at"
    sorted_keys = f"sort_array(transform(slice({words}, 3, size({words})), (third, at) -> {packed_key}))"
    same_hash = " OR ".join(
        f"shiftright(tag ^ get(tags, place {sign} 1), 32) = 0" for sign in "-+"
    )
    candidates = _let("tags", sorted_keys, f"filter(tags, (tag, place) -> {same_hash})")

    position = "int(tag & 4294967295)"
    trigram = named_struct(
        phrase=f"array_join(slice({words}, {position} + 1, 3), ' ')", at=position
    )
    same_text = " OR ".join(
        f"gram.phrase = get(grams, place {sign} 1).phrase" for sign in "-+"
    )
    sorted_trigrams = f"sort_array(transform({candidates}, tag -> {trigram}))"
    repeated = _let(
        "grams", sorted_trigrams, f"filter(grams, (gram, place) -> {same_text})"
    )
    return f"size(array_distinct(flatten(transform({repeated}, gram -> array(gram.at, gram.at + 1, gram.at + 2)))))"


def _counts_expr(text: str, stop_words: Sequence[str]) -> str:
    """Build a SQL struct of all the counts that rules can reference."""
    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(body, {_SYMBOL})",
        "n_capitals": f"length(concat_ws('', regexp_extract_all(body, {_CAPITALS}, 0)))",
        "n_stop_words": f"size(filter(words, word -> {is_in('word', stop_word_variants)}))",
        "n_repeat_words": _count_repeated_words("words"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": f"size(filter(lines, line -> line RLIKE {_BULLET_LINE}))",
        "n_ellipsis_lines": f"size(filter(lines, line -> {_ELLIPSIS_LINE}))",
    }
    counts_struct = named_struct(
        **{name: f"bigint({value})" for name, value in counts.items()}
    )
    with_lines = _let(
        "lines",
        rf"filter(split(body, '\n'), line -> line RLIKE {_WORD})",
        counts_struct,
    )
    return _let(
        "body", text, _let("words", f"regexp_extract_all(body, {_WORD}, 0)", with_lines)
    )


def compile_rules(
    text: str, rules: Sequence[Rule] = RULES, stop_words: Sequence[str] = STOP_WORDS
) -> str:
    """Compile `rules` into one SQL struct of `counts`, `failed_rules` and `kept`. `text` must be non-null."""
    failed = f"CAST({true_condition_names({rule.name: rule.is_broken('counts') for rule in rules})} AS array<string>)"
    result_struct = named_struct(
        counts="counts", failed_rules="failed", kept="size(failed) = 0"
    )
    return _let(
        "counts", _counts_expr(text, stop_words), _let("failed", failed, result_struct)
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add `counts`, `failed_rules` (names, in rule order) and `kept` (true if no rule failed) to each document.

    Words are split on ASCII whitespace, and blank lines are ignored. Null or empty text has zero counts,
    so by default it fails only `too_few_words`. Bounds are inclusive. Rows are evaluated independently,
    without a shuffle, so ids and duplicates have no effect. Long texts are not truncated. Other columns
    are preserved unless they share a name with an output column, and empty input returns no rows.
    """
    return with_struct_fields(docs, F.expr(compile_rules(TEXT, rules, stop_words)))
