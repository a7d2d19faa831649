"""Quality rules for documents: a table of thresholds compiled into Spark expressions.

Every rule bounds one measure of a text. The measures and the verdict are built-in Spark functions
in one projection over the scan: no shuffle, no user function, one pass over the texts. What several
measures use, such as the words, is bound to a variable, so a filter on the verdict works it out once.

The stop-word rule only judges texts in Latin letters, the script of all languages it has words of.

Defined results: a null or empty text has no words, so every count is zero and the document is not
kept. Repeated rows are judged each on their own. Other columns are not read.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.text import SPACES, read_documents, word_array

NOT_SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5

#: Very frequent function words of languages written in Latin letters, one language a line.
STOP_WORDS = (
    "the of and to in a is that it for on was be with as this by at are an from or not have he "
    "der die das und ist von den zu des mit auf für im nicht ein eine sich dem als auch es "
    "le la les de et un une est que des en du pour dans qui sur pas au par ce il "
    "el los las y del se por con no una su para lo al como más o pero sus "
    "il di che è per una sono non mi ho lo ma ha con ti si cosa gli della dei "
    "o que não do da em um para é com uma os no se na por mais as dos "
    "het een van ik te dat die niet we is en op met zijn voor maar er om "
    "nie to się na i w z że do jest jak co a ale po tak dla od przez "
    "och att det som en på är av för med den till har inte om ett men var "
    "og i på at er en til af det som for med der ikke har vi kan være "
    "bir ve bu da de için ne ile çok gibi daha o ama olarak kadar sonra "
    "yang dan di itu dengan untuk tidak ini dari dalam akan pada juga saya ke "
    "je se na v že to s z do o jsem jako za by ale si po tak "
    "ja on ei että se oli hän mutta kun niin tai ovat joka myös kuin mitä "
    "a az és hogy nem is egy ez de van meg csak már mint volt el "
    "și în la nu o de pe cu din care este mai ce sunt fi"
).split()


class Rule(NamedTuple):
    """A measure must lie in ``[at_least, at_most]``; ``None`` leaves that side open."""

    measure: str
    at_least: float | None
    at_most: float | None


RULES = (
    Rule("mean_word_length", 2.0, 14.0),
    Rule("symbols_per_word", None, 0.5),
    Rule("stop_word_share", 0.03, None),
    Rule("duplicate_line_share", None, 0.4),
    Rule("letter_word_share", 0.6, None),
    Rule("exclamation_share", None, 0.3),
)


def _bound(value: Column, function) -> Column:
    """``function`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), function)[0]


def _repeated_words(grams: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more.

    The hashes are sorted with their positions, so equal ones are neighbours; the positions of
    those, in order, are then joined into covered stretches.
    """
    at = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("start"))))

    def starts(s: Column) -> Column:
        gram = lambda k: F.get(s, k)["gram"]
        twice = F.filter(
            F.sequence(F.lit(0), F.size(s) - 1),
            lambda k: F.coalesce(gram(k) == gram(k - 1), F.lit(False)) | F.coalesce(gram(k) == gram(k + 1), F.lit(False)),
        )
        return F.sort_array(F.transform(twice, lambda k: s[k]["start"]))

    ordered = _bound(at, starts)
    covered = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda a, p: F.struct((p + WINDOW).alias("end"), (a["words"] + p + WINDOW - F.greatest(a["end"], p)).alias("words")),
        lambda a: a["words"],
    )
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0)).otherwise(covered)


def _counts(text: Column, words: Column, lines: Column) -> Column:
    size_without = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    count = lambda test: F.size(F.filter(words, test)).cast("long")
    last = F.size(words) - WINDOW
    gram = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
    grams = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), gram)).otherwise(F.array().cast("array<bigint>"))
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        size_without(SPACES).alias("word_chars"),
        size_without(NOT_SYMBOLS).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _bound(grams, _repeated_words).cast("long").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        count(lambda w: F.lower(w).isin(STOP_WORDS)).alias("n_stop_words"),
        count(lambda w: w.rlike(r"\p{L}")).alias("n_letter_words"),
        count(lambda w: w.rlike(r"\p{IsLatin}")).alias("n_latin_words"),
        size_without("[^!]+").alias("n_exclamations"),
    )


def _ratios(counts: Column) -> dict[str, Column]:
    words = F.greatest(counts["n_words"], F.lit(1))
    covered = 2 * counts["n_latin_words"] >= counts["n_letter_words"]
    return {
        "mean_word_length": counts["word_chars"] / words,
        "symbols_per_word": counts["n_symbols"] / words,
        "stop_word_share": F.when(covered, counts["n_stop_words"] / words),
        "letter_word_share": counts["n_letter_words"] / words,
        "exclamation_share": counts["n_exclamations"] / words,
        "duplicate_line_share": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
    }


def _broken(rule: Rule, value: Column) -> Column:
    """The rule's measure if it is out of bounds; an unknown measure breaks no rule."""
    low = F.lit(False) if rule.at_least is None else value < rule.at_least
    high = F.lit(False) if rule.at_most is None else value > rule.at_most
    return F.when(low | high, F.lit(rule.measure))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document's counts, the base verdict, whether it is kept, its ratios and the rules it breaks."""

    def judge(counts: Column) -> Column:
        ratios = _ratios(counts)
        failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
        broken = F.array_compact(F.array(*[_broken(rule, ratios[rule.measure]) for rule in rules]))
        first = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(
            *[counts[c].alias(c) for c in first], failed.alias("base_failed"), (~failed & (F.size(broken) == 0)).alias("kept"),
            *[ratio.alias(name) for name, ratio in ratios.items()], broken.alias("broken_rules"),
        )

    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = F.struct(text.alias("text"), word_array(F.col("text")).alias("words"), lines.alias("lines"))
    counts = _bound(parts, lambda p: _counts(p["text"], p["words"], p["lines"]))
    return docs.select("doc_id", _bound(counts, judge).alias("judged")).select("doc_id", "judged.*")


def documents_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the ``documents`` table."""
    return apply_rules(read_documents(spark, data_dir, "doc_id", "text"))
