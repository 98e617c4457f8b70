"""Personal data: pattern matches, and identifiers that contexts learned from them reveal.

Emails, IP addresses, card and phone numbers that their patterns match and
that pass their checks are the seeds. The word before an identifier is a
lexical pattern: a word that mostly stands before phone numbers reveals
further phone numbers that the phone pattern misses. Patterns and instances
form a graph: a pattern's confidence is the share of its distinct instances that
are known to be of its kind, and what a confident pattern reveals is known from
then on. Both are counted in turn until no further pattern becomes confident.
Confident patterns are then applied to every text.

All of it is DataFrame expressions. A text is searched where it lies. The
identifiers with their contexts are a table of their own, which is joined with
the patterns; what they reveal is joined to the texts by a digest of the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import bind, computed, stored, unused_name, whole_text

KINDS = ("email", "ip", "card", "phone")

# Each kind: what must occur for a search to be worth it, and the pattern. Possessive repeats and the
# anchors at run starts match the same spans as the plain patterns, in time linear in the text.
_NAME = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": ("@", rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){12}", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}

# What may be an identifier in a revealing context: an address-like token or seven digits and more.
LOOSE_GATE = r"@|[0-9](?:[\x20().-]{0,3}[0-9]){6}"
LOOSE = r"(?<!\S)[^\s@]++@[^\s@]++|\+?\(?[0-9](?:[\x20().-]{0,3}[0-9]){6,}+"
# How far before an identifier its context may begin.
CONTEXT_CHARS = 40
CHUNK = 256

MIN_CONFIDENCE = 0.55
MIN_INSTANCES = 5


def _chunks(n: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of the first index, from 1, of each chunk of ``CHUNK`` out of ``n`` elements.

    Growing an array copies it, which takes quadratic time for long ones; by chunks it stays near linear.
    """
    return F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1)), F.lit(CHUNK)), body)


def find_spans(text: Column, pattern: str) -> Column:
    """Array of (start, end, value, before) of the leftmost non-overlapping matches, in code points.

    ``before`` is the end of the text between this match and the one before it.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def place(gaps: Column, hits: Column) -> Column:
        """(at, spans) of a chunk, counted from its own beginning."""

        def add(acc: Column, hit: Column) -> Column:
            gap = F.get(gaps, F.size(acc["spans"]))
            start = acc["at"] + F.length(gap)
            end = start + F.length(hit)
            span = F.struct(start.alias("start"), end.alias("end"), hit.alias("value"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"))
            return F.struct(end.alias("at"), F.array_append(acc["spans"], span).alias("spans"))

        return F.aggregate(hits, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)

    def shifted(chunks: Column) -> Column:
        zero = F.array(F.lit(0))
        begins = F.aggregate(chunks, zero, lambda acc, c: F.array_append(acc, F.element_at(acc, -1) + c["at"]))

        def shift(chunk: Column, begin: Column) -> Column:
            return F.transform(
                chunk["spans"],
                lambda s: F.struct((s["start"] + begin).alias("start"), (s["end"] + begin).alias("end"), s["value"].alias("value"), s["before"].alias("before")),
            )

        return F.flatten(bind(begins, lambda b: F.transform(chunks, lambda c, i: shift(c, F.get(b, i)))))

    def spans(found: Column) -> Column:
        cut = lambda name, first: F.slice(found[name], first, F.lit(CHUNK))
        return bind(_chunks(F.size(found["hits"]), lambda first: bind(cut("gaps", first), lambda g: place(g, cut("hits", first)))), shifted)

    found = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"))
    return bind(found, spans)


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _tagged(spans: Column, kind: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(kind.alias("kind"), *[s[c].alias(c) for c in ("start", "end", "value", "before")]))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})?"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Array of (kind, start, end, value, before) of all valid pattern matches, by kind, then start."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")

    def matches(kind: str) -> Column:
        gate, pattern = PATTERNS[kind]
        valid = F.filter(find_spans(text, pattern), lambda s: _valid(kind, s["value"]))
        return F.when(text.rlike(gate), _tagged(valid, F.lit(kind))).otherwise(none)

    return F.concat(*[matches(kind) for kind in KINDS])


def _loose_spans(text: Column, base: Column) -> Column:
    """Possible identifiers that no base span overlaps."""
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    def free(spans: Column) -> Column:
        """The spans of a chunk, each compared with the base spans between the chunk's ends only."""
        reach = F.struct(F.get(spans, F.lit(0))["start"].alias("start"), F.element_at(spans, -1)["end"].alias("end"))
        near = bind(reach, lambda r: F.filter(base, lambda b: overlap(b, r)))
        return F.when(F.size(spans) == 0, spans).otherwise(bind(near, lambda n: F.filter(spans, lambda s: ~F.exists(n, lambda b: overlap(b, s)))))

    def all_free(spans: Column) -> Column:
        return F.flatten(_chunks(F.size(spans), lambda first: bind(F.slice(spans, first, F.lit(CHUNK)), free)))

    return F.when(text.rlike(LOOSE_GATE), bind(find_spans(text, LOOSE), all_free)).otherwise(none)


def _context(before: Column) -> Column:
    """The lexical pattern: the last word before an identifier, folded, with a closing colon if it has one."""
    return F.lower(F.regexp_extract(before, r"([\p{L}\p{M}]++:?)[^\p{L}\p{N}]*$", 1))


def _shape(value: Column) -> Column:
    return F.when(value.contains("@"), "address").otherwise("number")


def learn_patterns(found: DataFrame) -> DataFrame:
    """Confident patterns from ``found`` (kind or null, context, shape, value), one row per context and shape."""
    one = found.where("context != ''").groupBy("context", "shape", "value").agg(F.max("kind").alias("seed"))
    edges = stored(one, "identifier-contexts")
    kinds = F.array(*[F.lit(k) for k in KINDS])
    counts = [F.count_if(F.col("kind") == k) for k in KINDS]
    judged, patterns = edges.withColumnRenamed("seed", "kind"), None
    while True:
        best = judged.groupBy("context", "shape").agg(F.count("*").alias("n"), F.array(*counts).alias("counts"))
        most = F.array_max("counts")
        sure = best.where((F.col("n") >= MIN_INSTANCES) & (most >= MIN_CONFIDENCE * F.col("n"))).select(
            "context", "shape", (most / F.col("n")).alias("confidence"), F.get(kinds, F.array_position("counts", most).cast("int") - 1).alias("kind")
        )
        new = stored(sure if patterns is None else sure.join(patterns, ["context", "shape"], "left_anti"), "identifier-patterns")
        patterns = new if patterns is None else patterns.unionByName(new)
        if new.isEmpty():
            return patterns
        # What the patterns reveal counts from now on, also where it stands in other contexts.
        revealed = edges.where("seed is null").join(patterns, ["context", "shape"]).groupBy("value").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("guess"))
        judged = edges.join(revealed, "value", "left").select("context", "shape", F.coalesce("seed", "guess").alias("kind"))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with an array column ``spans`` of (kind, start, end, revealed).

    Positions are code points, the end exclusive. Pattern matches come first,
    by kind and start, then what contexts revealed, likewise; ``revealed`` tells
    them apart. Null and empty texts have no spans. A column already called
    ``spans`` is replaced.
    """
    base = docs.drop(*[c for c in docs.columns if c.lower() == "spans"])
    b, k, r = (unused_name(base, n) for n in ("base_", "text_key_", "revealed_"))
    found = computed(base, b, base_spans(whole_text(F.col(text))))
    key = F.unhex(F.md5(whole_text(F.col(text))))
    revealed = _revealed_spans(found.select(key.alias("text_key"), whole_text(F.col(text)).alias("text"), F.col(b).alias("base")))
    joined = found.withColumn(k, key).join(revealed.select(F.col("text_key").alias(k), F.col("revealed").alias(r)), k, "left")
    known = F.transform(b, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(False).alias("revealed")))
    ordered = F.concat(*[_of_kind(F.col(r), kind) for kind in KINDS])
    every = F.concat(known, F.coalesce(ordered, F.array().cast("array<struct<kind:string,start:int,end:int,revealed:boolean>>")))
    return joined.select(*[F.col(f"`{c}`") for c in base.columns], every.alias("spans"))


def _revealed_spans(found: DataFrame) -> DataFrame:
    """(text_key, revealed) of the texts in which contexts reveal identifiers, by start, from (text_key, text, base)."""
    loose = _tagged(_loose_spans(F.col("text"), F.col("base")), F.lit(None).cast("string"))
    seen = found.select("text_key", F.explode(F.concat("base", loose)).alias("s")).select(
        "text_key", "s.kind", _context(F.col("s.before")).alias("context"), _shape(F.col("s.value")).alias("shape"), "s.value", "s.start", "s.end"
    )
    seen = stored(seen, "identifiers")
    patterns = stored(learn_patterns(seen).select("context", "shape", "kind"), "identifier-table")
    # Copies of a text share its key and its spans.
    spots = seen.where("kind is null and context != ''").select("text_key", "context", "shape", "start", "end").distinct()
    span = F.struct("start", "end", "kind")
    per_text = spots.join(patterns, ["context", "shape"]).groupBy("text_key").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    told = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(True).alias("revealed")))
    return stored(per_text.select("text_key", told.alias("revealed")), "revealed-identifiers")


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""

    def mask(part: Column, begin: Column, chunk: Column) -> Column:
        """(at, out) after the spans of a chunk; ``part`` is the text from ``begin`` to the last of them."""

        def step(acc: Column, s: Column) -> Column:
            gap = F.substring(part, acc["at"] - begin + 1, s["start"] - acc["at"])
            label = F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))
            out = F.when(s["start"] < acc["at"], acc["out"]).otherwise(F.concat(acc["out"], gap, label))
            return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), out.alias("out"))

        return F.aggregate(chunk, F.struct(begin.alias("at"), F.lit("").alias("out")), step)

    def all_masked(by_start: Column) -> Column:
        def step(acc: Column, first: Column) -> Column:
            def add(chunk: Column) -> Column:
                end = F.array_max(F.transform(chunk, lambda s: s["end"]))
                part = F.substring(text, acc["at"] + 1, F.greatest(end - acc["at"], F.lit(0)))
                done = bind(part, lambda p: mask(p, acc["at"], chunk))
                return bind(done, lambda d: F.struct(d["at"].alias("at"), F.concat(acc["out"], d["out"]).alias("out")))

            return bind(F.slice(by_start, first, F.lit(CHUNK)), add)

        firsts = _chunks(F.size(by_start), lambda first: first)
        zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        return F.aggregate(firsts, zero, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))

    by_start = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) == 0, text).otherwise(bind(by_start, all_masked))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all personal data in the text masked; null texts stay null."""
    held = unused_name(docs, "spans_before") if "spans" in {c.lower() for c in docs.columns} else None
    source = docs.withColumnRenamed("spans", held) if held else docs
    masked = find_personal_data(source, text).withColumn(text, mask_spans(F.col(text), F.col("spans"))).drop("spans")
    return masked.withColumnRenamed(held, "spans") if held else masked


def span_digests(found: DataFrame) -> DataFrame:
    """Per document: base counts by kind, a digest of the base spans, and all spans as text."""
    spans = F.col("spans")

    def told(s: Column) -> Column:
        return F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))

    base = F.filter(spans, lambda s: ~s["revealed"])
    def by_start(kind: str) -> Column:
        """The spans of a kind in text order, those that contexts revealed among the others."""
        return F.sort_array(F.transform(_of_kind(spans, kind), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    by_kind = F.array_join(F.flatten(F.array(*[F.transform(by_start(k), told) for k in KINDS])), ",")
    return found.select(
        "doc_id",
        *[F.size(_of_kind(base, k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.array_join(F.transform(base, told), ","), 256).alias("base_sha256"),
        by_kind.alias("spans"),
    )
