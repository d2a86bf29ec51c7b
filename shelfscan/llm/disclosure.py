"""Personal data and the words that give it away.

Four kinds of values are protected: e-mail addresses, IPv4 addresses, card numbers
and telephone numbers. Removing them is not enough when another word of the text tells what
stood there. Following the information-theoretic view of sanitisation (Sanchez and
Batet, 2016), a word discloses an entity as far as seeing the word lowers the surprise
of seeing the entity: their pointwise mutual information over the information of the
entity itself, both estimated over all documents. Words above a threshold are
protected too. Most values occur only once, so they are also pooled: an address counts
for its mail domain, and every value for its kind.

Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.session import stage

#: Kind and pattern, in the order of the kinds. Possessive repeats and the look
#: behind keep the time linear in texts without white space.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
TERM = "term"
KINDS = [*PATTERNS, TERM]
#: A word discloses an entity from this share of the entity's information on. So many different texts must hold both, as a
#: rare word meets an entity a few times by chance.
DISCLOSURE, TEXTS = 0.6, 10
_WORD = r"\p{L}[\p{L}\p{N}]{2,}+"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.try_cast("double") <= 255)
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _positions(text: Column, pattern: Column, found: Column, kind: str) -> Column:
    """The matches as spans, from the lengths of what stands between them.

    Positions are summed within chunks of matches, so that thousands of matches in a
    text stay cheap.
    """
    between = F.split(text, pattern, -1)
    n = F.size(found)
    pairs = F.transform(F.arrays_zip(F.slice(between, 1, n).alias("gap"), found.alias("value")),
                        lambda p: F.struct(F.length(p["gap"]).alias("gap"), F.length(p["value"]).alias("length"), p["value"].alias("value")))
    chunks = F.transform(F.sequence(F.lit(0), F.floor((n - 1) / _CHUNK).cast("int")), lambda i: F.slice(pairs, i * _CHUNK + 1, _CHUNK))
    lengths = F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda total, p: total + p["gap"] + p["length"]))
    offsets = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<int>)").alias("list")),
                          lambda s, length: F.struct((s["at"] + length).alias("at"), F.concat(s["list"], F.array(s["at"])).alias("list")),
                          lambda s: s["list"])

    def step(state: Column, p: Column) -> Column:
        begin = state["at"] + p["gap"]
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (begin + p["length"]).alias("end"), p["value"])
        return F.struct((begin + p["length"]).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.flatten(F.zip_with(chunks, offsets, lambda chunk, at: F.aggregate(
        chunk, F.struct(at.alias("at"), F.expr(_NONE).alias("spans")), step, lambda state: state["spans"])))


_CHUNK = 128
_NONE = "cast(array() as array<struct<start:int,rank:int,end:int,value:string>>)"


def _valid_spans(text: Column, kind: str, pattern: str) -> Column:
    found = F.col(f"_{kind}")
    positions = _positions(text, F.lit(pattern), found, kind)
    return (F.when(F.exists(found, lambda value: _valid(kind, value)), F.filter(positions, lambda span: _valid(kind, span["value"])))
            .otherwise(F.expr(_NONE)))


def protected_values(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the protected values of ``text`` by start, then kind. Matches that fail their check are dropped."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("*", *(F.when(F.contains(text, F.lit(_NEEDS[kind])) if kind in _NEEDS else F.lit(True),
                                      F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias(f"_{kind}")
                               for kind, pattern in PATTERNS.items()))
    spans = [_valid_spans(text, kind, pattern) for kind, pattern in PATTERNS.items()]
    return found.withColumn("spans", F.array_sort(F.concat(*spans))).drop(*(f"_{kind}" for kind in PATTERNS))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))


def _entities(spans: Column) -> Column:
    """What the protected values of a text stand for: the values themselves, mail domains and kinds."""
    kinds = F.transform(spans, lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1))
    values = F.transform(spans, lambda s: F.lower(s["value"]))
    domains = F.transform(F.filter(values, lambda v: v.contains("@")), lambda v: F.concat(F.lit("@"), F.substring_index(v, "@", -1)))
    return F.array_distinct(F.concat(values, domains, kinds))


def disclosing_terms(docs: DataFrame, valued: DataFrame, disclosure: float = DISCLOSURE, texts: int = TEXTS) -> DataFrame:
    """(id, terms): the words of a document that disclose one of its entities.

    ``docs`` has ``text``; ``valued`` has a row (id, copy, entities, words) per document
    with protected values. Equal texts (``copy``) count once as evidence for a word.
    """
    first = valued.groupBy("copy").agg(F.min("id").alias("id")).select("id")
    once = valued.join(first, ["id"], "left_semi")
    # An entity in too few texts has no evidence for any word; most values are such.
    with_entity = once.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity"))
    with_entity = stage(with_entity.where(F.col("with_entity") >= texts), "repeated-entities")
    pairs = (once.select(F.explode("entities").alias("entity"), "words").join(with_entity.select("entity"), ["entity"], "left_semi")
             .select("entity", F.explode("words").alias("term")))
    strong = stage(pairs.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= texts), "repeated-terms")
    wanted = strong.select("term").distinct()
    with_term = (docs.select(F.explode(_words(F.col("text"))).alias("term")).join(wanted, ["term"], "left_semi")
                 .groupBy("term").agg(F.count(F.lit(1)).alias("with_term")))
    total = F.lit(float(docs.count()))
    told = F.log(F.col("both") * total / (F.col("with_term") * F.col("with_entity")))
    telling = stage(strong.join(with_term, ["term"]).join(with_entity, ["entity"])
                    .where((total > F.col("with_entity")) & (told >= disclosure * F.log(total / F.col("with_entity"))))
                    .select("entity", "term"), "telling-terms")
    own = valued.select("id", F.explode("entities").alias("entity"), "words").join(telling.select("entity").distinct(), ["entity"], "left_semi")
    return (own.select("id", "entity", F.explode("words").alias("term")).join(telling, ["entity", "term"])
            .groupBy("id").agg(F.array_sort(F.collect_set("term")).alias("terms")))


def find_disclosures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and ``spans``, an array of (start, rank, end, value) by start and kind.

    Positions count characters, ``end`` is exclusive and ``rank`` indexes ``KINDS``.
    Null and empty texts have no spans. Repeated rows stay repeated; rows without
    an id keep their protected values but have no disclosing words.
    """
    plain = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # Disclosing words are looked for outside the protected values, which are blanked for that.
    blank = _replaced(F.col("text"), F.col("spans"), lambda rank, length, free: F.repeat(F.lit(" "), length))
    has = F.size("spans") > 0
    every = protected_values(plain).select("id", "spans", F.when(has, F.xxhash64("text")).alias("copy"), F.when(has, blank).alias("text"))
    every = stage(every, "protected-values")
    terms = disclosing_terms(plain, every.where("text is not null and id is not null").select("id", "copy", _entities(F.col("spans")).alias("entities"),
                                                                                             _words(F.col("text")).alias("words")))
    pattern = F.concat(F.lit(r"(?i)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    every = every.join(terms, ["id"], "left").withColumn("pattern", pattern)
    found = every.withColumn("found", F.when(F.col("terms").isNotNull(), F.regexp_extract_all("text", F.col("pattern"), F.lit(0))))
    more = F.when(F.size("found") > 0, _positions(F.col("text"), F.col("pattern"), F.col("found"), TERM)).otherwise(F.expr(_NONE))
    return found.select(F.col("id").alias(doc_id), F.array_sort(F.concat("spans", more)).alias("spans"))


def _replaced(text: Column, spans: Column, new: Callable[[Column, Column, Column], Column]) -> Column:
    """The text with something else for each span: ``new`` gets its rank, its length and whether it is free of earlier ones.

    Of a span that overlaps earlier ones only what lies beyond them is replaced.
    """

    def step(state: Column, span: Column) -> Column:
        begin = F.greatest(span["start"], state["at"])
        piece = new(span["rank"], F.greatest(span["end"] - begin, F.lit(0)), span["start"] >= state["at"])
        out = F.concat(state["out"], F.substring(text, state["at"] + 1, begin - state["at"]), piece)
        return F.struct(F.greatest(begin, span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span generalised to its kind in brackets; overlapping spans give one."""
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))
    return _replaced(text, spans, lambda rank, length, free: F.when(free, F.element_at(names, rank + 1)).otherwise(F.lit("")))
