"""Secrets in texts: passwords and tokens that are assigned, access keys, long hexadecimal runs.

A text can only match a rule if it holds certain trigrams. Which ones follows
from the rule's regular expression, as alternatives of trigrams that must all
occur. An inverted index lists the documents of every such trigram, the lists
of an alternative are intersected, and only the documents left are searched.
A rule without mandatory trigrams searches every text. All of it is made of
Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored
from clickpulse.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` (0: the whole match) has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)

SPANS = "array<struct<start:int,rule:int,kind:string,end:int>>"

#: More alternatives than this make a part of a pattern count as unknown.
MOST_ALTERNATIVES = 64

#: Matches merged at once, and code points of a text in one chunk.
BLOCK = 128
CHUNK = 1024

#: Stands for text that a pattern leaves open.
_GAP = "\0"


def mandatory_trigrams(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams; a text that matches holds all trigrams of at least one.

    Empty if some match needs no trigram.
    """
    alternatives = set()
    for literal in _literals(_parser.parse(pattern)):
        runs = literal.lower().split(_GAP)
        alternatives.add(frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2)))
    return [] if frozenset() in alternatives else sorted(alternatives, key=sorted)


def _literals(parsed: Sequence) -> set[str]:
    """The texts that a parsed pattern stands for, with gaps where it leaves characters open."""
    texts = {""}
    for kind, value in parsed:
        if kind is op.LITERAL:
            own = {chr(value)}
        elif kind is op.SUBPATTERN:
            own = _literals(value[-1])
        elif kind is op.BRANCH:
            own = set().union(*map(_literals, value[1]))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            least, most, inner = value
            own = _literals(inner)
            if (least, most) != (1, 1):
                own = {text + _GAP for text in own} if least else own | {""} if most == 1 else {_GAP}
        elif kind is op.AT:
            own = {""}
        else:
            own = {_GAP}
        own = {_GAP} if any(text.strip(_GAP) == "" and text for text in own) else own
        texts = {a + b for a, b in product(texts, own)} if len(texts) * len(own) <= MOST_ALTERNATIVES \
            else {text + _GAP for text in texts}
    return texts


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index of ``docs`` (doc_id, text) for the given trigrams: one row per trigram and document."""
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(gram)), F.lit(gram)) for gram in trigrams]))
    return lowered.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``doc_id`` and the kinds whose mandatory trigrams its text holds; rules without any are left out."""
    terms = [(rule.kind, number, gram, len(grams)) for rule in rules
             for number, grams in enumerate(mandatory_trigrams(rule.pattern)) for gram in sorted(grams)]
    wanted = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(number).alias("alternative"),
                                          F.lit(gram).alias("gram"), F.lit(size).alias("size"))
                                 for kind, number, gram, size in terms])).alias("term")
    query = docs.sparkSession.range(1).select(wanted).select("term.*")
    postings = trigram_postings(docs, sorted({gram for _, _, gram, _ in terms}))
    met = (postings.join(F.broadcast(query), F.col("trigram") == F.col("gram"))  # a few rows per rule
           .groupBy("doc_id", "kind", "alternative", "size").agg(F.collect_set("gram").alias("grams"))
           .where(F.size("grams") == F.col("size")))
    return met.groupBy(F.col("doc_id").alias("_found_in")).agg(F.collect_set("kind").alias("_kinds"))


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of an array of whole numbers, all up to it merged (sums, or the greatest), from 0 on.

    Blocks are merged first, so that each number only looks back through its own
    block and a text with very many matches takes time in proportion.
    """
    def merged(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), merge)

    def through(values: Column, before: Column) -> Column:
        return F.transform(values, lambda _, at: merge(
            F.get(before, _block(at)), merged(F.slice(values, _block(at) * BLOCK + 1, at % BLOCK + 1))))

    def in_blocks(values: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), _block(F.size(values))), lambda block: merged(F.slice(values, block * BLOCK + 1, BLOCK)))
        before = named(blocks, lambda blocks: F.transform(blocks, lambda _, block: merged(F.slice(blocks, 1, block))))
        return named(before, lambda before: through(values, before))

    return named(values, in_blocks)


def _block(at: Column) -> Column:
    return F.floor(at / BLOCK).cast("int")


def spans_of(text: Column, rule: Rule, number: int) -> Column:
    """Every match of a rule, leftmost first and without overlaps, by code points.

    The text between matches and the matches alternate, so their lengths add up
    to the places.
    """
    pattern = F.lit(rule.pattern)
    parts = F.transform(
        F.arrays_zip(F.split(text, rule.pattern, -1).alias("between"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
                     F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("measured")),
        lambda part: F.struct(F.length(part["between"]).alias("between"), F.coalesce(F.length(part["found"]), F.lit(0)).alias("found"),
                              F.coalesce(F.length(part["measured"]) >= rule.least, F.lit(False)).alias("kept")))

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda part: part["between"] + part["found"]), lambda a, b: a + b)
        spans = F.zip_with(parts, ends, lambda part, end: F.when(part["kept"], F.struct(
            (end - part["found"]).alias("start"), F.lit(number).alias("rule"), F.lit(rule.kind).alias("kind"), end.alias("end"))))
        return F.array_compact(spans).cast(SPANS)

    return named(parts, lambda parts: F.when(F.exists(parts, lambda part: part["kept"]), placed(parts)).otherwise(F.array().cast(SPANS)))


def find_secrets(docs: DataFrame, name: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` (doc_id, text and others) with the secrets of each text in the new column ``name``.

    Secrets are structs of start, rule (its number), kind and end, sorted so;
    places count code points and an end is exclusive. Null and empty texts have
    none. Repeated rows and documents without an id are searched like others.
    """
    found = stored(candidates(docs, rules), "candidates")  # few enough to leave the texts where they are, as a rule
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["_found_in"]), "left")
    spans = []
    for number, rule in enumerate(rules):
        own = spans_of(F.coalesce(docs["text"], F.lit("")), rule, number)
        if mandatory_trigrams(rule.pattern):
            own = F.when(F.array_contains(found["_kinds"], rule.kind), own).otherwise(F.array().cast(SPANS))
        spans.append(own)
    return joined.select(*[docs[column] for column in docs.columns], F.array_sort(F.concat(*spans)).alias(name))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every stretch that secrets cover replaced by ``mark``."""
    def cut(chunks: Column, start: Column, end: Column) -> Column:
        """Code points from ``start`` to ``end``, looked for in their own chunks alone."""
        first = F.floor(start / CHUNK).cast("int")
        near = F.array_join(F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1), "")
        return F.substring(near, start % CHUNK + 1, end - start)

    def without(chunks: Column) -> Column:
        reached = running(F.transform(secrets, lambda span: span["end"]), lambda a, b: F.greatest(a, b))
        return named(reached, lambda reached: kept(chunks, reached))

    def kept(chunks: Column, reached: Column) -> Column:
        before = F.transform(secrets, lambda span, at: F.struct(
            F.coalesce(F.get(reached, at - 1), F.lit(0)).alias("from"), span["start"].alias("to")))
        between = F.transform(F.filter(before, lambda gap: gap["from"] <= gap["to"]), lambda gap: cut(chunks, gap["from"], gap["to"]))
        rest = cut(chunks, F.element_at(reached, -1), F.length(text))
        return F.array_join(F.concat(between, F.array(rest)), mark)

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    return F.when(F.size(secrets) > 0, named(chunks, without)).otherwise(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document of a folder.

    doc_id, the number of each kind (n_assign, n_access, n_hex), all spans as
    ``kind:start:end`` with commas between, and the SHA-256 of that text.
    """
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"), "secrets")
    listed = found.select("doc_id", "secrets", F.concat_ws(",", F.transform(
        "secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))).alias("spans"))
    number = [_number_of(rule.kind).alias(f"n_{rule.kind}") for rule in RULES]
    return listed.select("doc_id", *number, F.sha2("spans", 256).alias("base_sha256"), "spans")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
