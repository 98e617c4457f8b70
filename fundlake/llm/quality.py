"""Quality rules: counts per document, and its distance from the usual shape of its language.

Each language gets a reference from all of its documents: the shares of its
character classes, and the shares of its common words (those making up at
least ``COMMON_SHARE`` of all its words, so there are at most
``1 / COMMON_SHARE`` of them whatever the corpus size). A document is kept
when the Jensen-Shannon distances of its own two histograms from the
reference are small enough. Distances of short texts are mostly noise, so each
is judged only from a minimum number of words on.

Everything is DataFrame expressions. Exact counts per language and word build the
references; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import WORD_BREAKS, bind, computed, stored, unused_name, whole_text, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PCT = 50
WINDOW_WORDS = 3

COMMON_SHARE = 0.01
MIN_WORDS_FOR_CHARACTERS = 20
MIN_WORDS_FOR_COMMON = 50
MAX_CHARACTER_DISTANCE = 0.3
MAX_COMMON_DISTANCE = 0.45

# Character classes as regular expressions of what they do not hold; the rest are other letters.
CLASSES = {"upper": r"\P{Lu}+", "digit": r"\P{N}+", "mark": r"[\p{L}\p{N}\p{M}\x20\x09-\x0D]+"}


def _class_counts(text: Column) -> dict[str, Column]:
    return {name: F.length(F.regexp_replace(text, outside, "")) for name, outside in CLASSES.items()}


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur at least twice, from the windows' hashes in text order.

    Sorting puts equal windows side by side, so time is n log n in the length of the text.
    """

    def covered(placed: Column) -> Column:
        """Words covered by the windows whose neighbour in the sorted (hash, at) pairs has the same hash."""
        twice = F.filter(placed, lambda x, i: F.get(placed, i + 1)["h"].eqNullSafe(x["h"]) | F.get(placed, i - 1)["h"].eqNullSafe(x["h"]))
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["at"])),
            zero,
            lambda acc, at: F.struct(
                (at + WINDOW_WORDS).alias("end"),
                (acc["n"] + at + WINDOW_WORDS - F.greatest(acc["end"], at)).alias("n"),
            ),
            lambda acc: acc["n"],
        )

    # Most texts repeat no window; counting distinct hashes tells so without sorting.
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(repeats, bind(pairs, covered)).otherwise(F.lit(0))


def _window_hashes(tokens: Column) -> Column:
    """64-bit hashes of all three-word windows."""
    none = F.array().cast("array<bigint>")
    return F.when(F.size(tokens) < WINDOW_WORDS, none).otherwise(
        bind(
            tokens,
            lambda w: F.transform(
                F.sequence(F.lit(0), F.size(w) - WINDOW_WORDS),
                lambda i: F.xxhash64(*[w[i + k] for k in range(WINDOW_WORDS)]),
            ),
        )
    )


def _divergence(p: Column, q: Column) -> Column:
    """One bin's part of the Jensen-Shannon divergence, in bits."""
    half = (p + q) / 2
    return (F.when(p > 0, p * F.log2(p / half)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / half)).otherwise(0.0)) / 2


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per language: class shares and common words with their exact shares, in one pass over all texts.

    A row with a null ``lang_key`` describes the documents whose language is null.
    """
    t = whole_text(F.col(text))
    facts = F.struct(words(F.col(text)).alias("words"), *[c.alias(n) for n, c in _class_counts(t).items()])
    per_doc = computed(docs.select(F.col(lang).alias("lang_key"), F.col(text)), "facts", facts)
    # Only the first word of a text carries its class counts.
    exploded = per_doc.select("lang_key", *[f"facts.{c}" for c in CLASSES], F.posexplode("facts.words").alias("at", "word"))
    first = F.col("at") == 0
    counts = exploded.groupBy("lang_key", "word").agg(F.count("*").alias("n"), *[F.sum(F.when(first, F.col(c))).alias(c) for c in CLASSES])
    counts = stored(counts, "word-counts")
    totals = counts.groupBy("lang_key").agg(
        F.sum("n").alias("n_words"), F.sum(F.col("n") * F.length("word")).alias("n_chars"), *[F.sum(c).alias(c) for c in CLASSES]
    )
    totals = stored(totals, "language-totals")
    of_lang = F.broadcast(totals.select(F.col("lang_key").alias("of"), "n_words"))
    shares = counts.join(of_lang, F.col("lang_key").eqNullSafe(F.col("of"))).select("of", "word", (F.col("n") / F.col("n_words")).alias("share"))
    common = shares.where(F.col("share") >= COMMON_SHARE).groupBy("of").agg(F.sort_array(F.collect_list(F.struct("word", "share"))).alias("common"))
    return totals.join(common, F.col("lang_key").eqNullSafe(F.col("of")), "left").select(
        "lang_key",
        F.struct(*[(F.col(c) / F.col("n_chars")).alias(c) for c in CLASSES]).alias("classes"),
        F.coalesce("common", F.array().cast("array<struct<word:string,share:double>>")).alias("common"),
    )


def _common_distance(tokens: Column, common: Column, known: Column) -> Column:
    """Distance between the document's and the language's shares of the common words.

    ``common`` holds the words with their shares, ``known`` the words alone.
    """
    total = F.size(tokens)

    def compare(found: Column) -> Column:
        each = F.transform(
            common, lambda c: _divergence((F.size(found) - F.size(F.array_remove(found, c["word"]))) / total, c["share"])
        )
        rest = F.greatest(F.lit(0.0), 1 - F.aggregate(common, F.lit(0.0), lambda a, c: a + c["share"]))
        return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(each, _divergence(1 - F.size(found) / total, rest), lambda a, x: a + x)))

    return bind(F.filter(tokens, lambda w: F.array_contains(known, w)), compare)


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with a struct column ``quality`` holding the counts, the distances and the verdict.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, character_distance, common_distance (null when the text is
    too short to be judged by it) and kept. A null or blank text has no words
    and is rejected. A column that is already called ``quality`` is replaced.
    Repeated rows are judged one by one; an empty table gives an empty result.
    """
    references = stored(language_references(docs, text, lang), "language-references")
    t = whole_text(F.col(text))
    w, h, k, r = (unused_name(docs, n) for n in ("words_", "windows_", "lang_key", "reference_"))
    known = references.select(F.col("lang_key").alias(k), F.struct("classes", "common", F.col("common.word").alias("known")).alias(r))
    # A language without words has no reference row; its documents are blank and need none.
    df = docs.join(known, F.col(lang).eqNullSafe(F.col(k)), "left")
    df = computed(df, w, words(F.col(text)))
    df = computed(df, h, _window_hashes(F.col(w)))

    lines = F.filter(F.split(t, "\n", -1), lambda x: F.btrim(x, F.lit(WORD_BREAKS)) != "")
    n_words, word_chars = F.size(w), F.length(F.array_join(w, ""))
    counted = F.struct(word_chars.alias("all"), *[c.alias(n) for n, c in _class_counts(t).items()])

    def character_distance(n: Column) -> Column:
        shares = {c: n[c] / n["all"] for c in CLASSES}
        ref = {c: F.col(r)["classes"][c] for c in CLASSES}
        rest = _divergence(
            F.greatest(F.lit(0.0), 1 - sum(shares.values())), F.greatest(F.lit(0.0), 1 - sum(ref.values()))
        )
        return F.sqrt(F.greatest(F.lit(0.0), sum((_divergence(shares[c], ref[c]) for c in CLASSES), rest)))

    facts = unused_name(docs, "facts_")
    df = computed(
        df,
        facts,
        F.struct(
            n_words.cast("long").alias("n_words"),
            word_chars.cast("long").alias("word_chars"),
            F.when(t.rlike(f"[{SYMBOLS}]"), F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).otherwise(0).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col(h)).cast("long").alias("n_repeat_words"),
            F.when(
                n_words >= MIN_WORDS_FOR_CHARACTERS,
                bind(counted, character_distance),
            ).alias("character_distance"),
            F.when(
                n_words >= MIN_WORDS_FOR_COMMON,
                _common_distance(F.col(w), F.col(r)["common"], F.col(r)["known"]),
            ).alias("common_distance"),
        ),
    )
    f = F.col(facts)
    base_failed = (f["n_words"] < MIN_WORDS) | (100 * f["n_repeat_words"] > MAX_REPEATED_PCT * f["n_words"])
    usual = (F.coalesce(f["character_distance"], F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & (
        F.coalesce(f["common_distance"], F.lit(0.0)) <= MAX_COMMON_DISTANCE
    )
    verdict = f.withField("base_failed", base_failed).withField("kept", ~base_failed & usual)
    own = [c for c in docs.columns if c.lower() != "quality"]
    return df.select(*[F.col(f"`{c}`") for c in own], verdict.alias("quality"))


def keep_good_documents(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with unchanged columns."""
    renamed = unused_name(docs, "quality_before") if "quality" in {c.lower() for c in docs.columns} else None
    source = docs.withColumnRenamed("quality", renamed) if renamed else docs
    kept = judge_quality(source, text, lang).where(F.col("quality.kept")).drop("quality")
    return (kept.withColumnRenamed(renamed, "quality") if renamed else kept).select(*[f"`{c}`" for c in docs.columns])
