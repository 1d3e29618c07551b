"""Secrets in text: fixed patterns, and strings that look random.

Two character Markov models, one of random strings and one of ordinary
identifiers, score each long unbroken string.  If the random model explains it
better by a clear margin, it is taken for a key or token.  Everything here is
built-in column functions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docket.llm.expressions import let, words
from docket.llm.staging import few_rows

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
#: Strings the models look at: 20 or more characters of keys, hashes and base64.
#: Shorter ones say too little to tell a key from a name.
LONG_STRING = r"[A-Za-z0-9+/_=-]{20,}"
#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
SPAN = "struct<start:bigint,rank:int,end:bigint,found:string,extra:bigint>"
_CODES = 128
#: Array elements summed up at a time.
_BLOCK = 256


def made_up_random_strings(docs: DataFrame, n: int = 3000) -> DataFrame:
    """``n`` random strings as hex, base64 and capitals, from SHA-256 digests."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    shape = F.when(F.col("id") % 3 == 0, F.substring(digest, 1, 40)).when(
        F.col("id") % 3 == 1, F.base64(F.unhex(digest))).otherwise(F.upper(F.conv(F.substring(digest, 1, 15), 16, 36)))
    return docs.sparkSession.range(n).select(shape.alias("text"), F.lit(True).alias("is_random"))


def labelled_strings(docs: DataFrame, text_col: str = "text", n_docs: int = 1000) -> DataFrame:
    """Samples to learn from: random strings, and the words of ``n_docs`` documents.

    The documents are those whose texts have the smallest hashes, so the sample
    is the same however the table is split.
    """
    some = few_rows(docs.select(F.coalesce(text_col, F.lit("")).alias("text")), n_docs, "text")
    plain = some.select(F.explode(words(F.col("text"))).alias("text"), F.lit(False).alias("is_random"))
    return made_up_random_strings(docs).union(plain)


def fit_markov_ratio(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio, random over ordinary, of each pair of characters.

    ``samples`` has ``text`` and ``is_random``; rows with a null are ignored.
    Only ASCII characters count.  Entry ``128 * a + b`` is for character ``b``
    after ``a``; code 0 stands before the first.  Each count is raised by one
    half, so without samples of a kind its pairs are all equally likely.
    """
    chars = F.filter(F.split("text", ""), lambda c: (c != "") & (F.ascii(c) > 0) & (F.ascii(c) < _CODES))
    codes = F.concat(F.array(F.lit(0)), F.transform(chars, lambda c: F.ascii(c)))
    pairs = let(codes, lambda c: F.transform(
        F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))), lambda x, i: F.element_at(c, i + 1) * _CODES + x))
    counted = samples.dropna().select("is_random", F.explode(pairs).alias("pair")).groupBy("pair").agg(
        F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("plain"))
    count = {r["pair"]: (r["random"] + 0.5, r["plain"] + 0.5) for r in counted.collect()}
    ratio = []
    for a in range(_CODES):
        row = [count.get(a * _CODES + b, (0.5, 0.5)) for b in range(_CODES)]
        random, plain = sum(r for r, _ in row), sum(p for _, p in row)
        ratio += [round(math.log(r / random) - math.log(p / plain), 4) for r, p in row]
    return ratio


def _log_ratio(text: Column, ratio: Column) -> Column:
    """How much better the random model explains an ASCII string."""
    start = F.struct(F.lit(0).alias("code"), F.lit(0.0).alias("sum"))
    return F.aggregate(
        F.filter(F.split(text, ""), lambda c: c != ""), start,
        lambda acc, c: F.struct(
            F.ascii(c).alias("code"), (acc["sum"] + F.element_at(ratio, acc["code"] * _CODES + F.ascii(c) + 1)).alias("sum")),
        lambda acc: acc["sum"])


def _totals(values: Column) -> Column:
    """The sum of the elements before each one of an array of BIGINT.

    Appending to an array copies it, so the sums are built block by block.
    """
    zero = F.lit(0).cast("bigint")

    def sums(part: Column, start: Column) -> Column:
        return F.slice(F.aggregate(part, F.array(start), lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x)),
                       F.lit(1), F.size(part))

    def blocks(values: Column) -> Column:
        last = F.floor((F.greatest(F.size(values), F.lit(1)) - 1) / _BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * _BLOCK + 1, F.lit(_BLOCK)))

    return let(let(values, blocks), lambda parts: let(
        sums(F.transform(parts, lambda part: F.aggregate(part, zero, lambda acc, x: acc + x)), zero),
        lambda starts: F.flatten(F.transform(parts, lambda part, i: sums(part, starts[i])))))


def _spans(text: Column, kind: str, pattern: str, keep) -> Column:
    """Where a pattern matches, leftmost first and without overlap, if ``keep`` says so.

    The text between matches and the matches themselves, in turn, add up to
    the positions.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def size(piece: Column) -> Column:
        return (F.length(piece["gap"]) + F.coalesce(F.length(piece["found"]), F.lit(0))).cast("bigint")

    def extra(piece: Column) -> Column:
        return (F.octet_length(piece["gap"]) - F.length(piece["gap"])).cast("bigint")

    def span(piece: Column, before: Column) -> Column:
        start = before["at"] + F.length(piece["gap"])
        return F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (start + F.length(piece["found"])).alias("end"),
            piece["found"].alias("found"), (before["extra"] + extra(piece)).alias("extra"))

    def placed(pieces: Column) -> Column:
        before = F.zip_with(_totals(F.transform(pieces, size)), _totals(F.transform(pieces, extra)),
                            lambda at, more: F.struct(at.alias("at"), more.alias("extra")))
        return F.filter(F.zip_with(pieces, before, span), lambda s: s["found"].isNotNull() & keep(s["found"]))

    return F.when(text.rlike(pattern), let(pieces, placed)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _edges(spans: Column, weight: int) -> Column:
    """Where spans start and end: ``weight`` more, then ``weight`` less."""
    return F.flatten(F.transform(spans, lambda s: F.array(*[
        F.struct(s[at].alias("at"), F.lit(by).cast("bigint").alias("by"), s["extra"].alias("extra"))
        for at, by in (("start", weight), ("end", -weight))])))


def _cut(data: Column, start: Column, end: Column, extra: Column) -> Column:
    """The text from ``start`` to ``end`` out of UTF-8 bytes, ``extra`` of which come on top of the characters before."""
    return F.substring(data, (start + extra + 1).cast("int"), (end - start).cast("int")).cast("string")


def _outside(long: Column, known: Column, data: Column) -> Column:
    """The parts of the ``long`` spans that no ``known`` one covers, found in one pass over all edges."""

    def parts(edges: Column, open_before: Column) -> Column:
        # One long span is open and no known one, which would add two.
        return F.filter(F.transform(edges, lambda e, i: F.when((i > 0) & (open_before[i] == 1), let(
            edges[i - 1], lambda last: F.struct(
                last["at"].alias("start"), F.lit(KINDS.index("random")).alias("rank"), e["at"].alias("end"),
                _cut(data, last["at"], e["at"], last["extra"]).alias("found"), last["extra"].alias("extra"))))),
            lambda s: s["end"] > s["start"])

    swept = let(F.sort_array(F.concat(_edges(long, 1), _edges(known, 2))), lambda edges: let(
        _totals(F.transform(edges, lambda e: e["by"])), lambda before: parts(edges, before)))
    return F.when((F.size(known) == 0) | (F.size(long) == 0), long).otherwise(swept)


def secret_spans(text: Column, ratio: list[float], least_ratio: float = 10.0) -> Column:
    """All secrets of a text, sorted by start and then kind.

    Each is a struct of ``start``, ``rank`` (its place in ``KINDS``), ``end``
    (exclusive, in characters), ``found`` and ``extra``, by how much the text
    before it is longer in UTF-8 bytes than in characters.  Where a long string
    overlaps pattern matches, the models look at each part outside them,
    however short.  A null text counts as empty.  Time grows with the length
    of a text, also if it is full of matches.
    """
    whole = F.coalesce(text, F.lit(""))
    fixed = F.concat(
        _spans(whole, "assign", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6),
        _spans(whole, "access", ACCESS, lambda m: F.length(m) >= 20),
        # Greedy runs of at least 24 are exactly the runs that are long enough.
        _spans(whole, "hex", HEX[:-1] + "{24,}", lambda m: F.lit(True)),
    )
    table = F.from_json(F.lit(json.dumps(ratio)), "array<double>")
    long = _spans(whole, "random", LONG_STRING, lambda m: F.lit(True))
    return let(F.struct(F.sort_array(fixed).alias("known"), long.alias("long"), whole.cast("binary").alias("data")), lambda t: F.sort_array(
        F.concat(t["known"], F.filter(
            _outside(t["long"], t["known"], t["data"]), lambda r: _log_ratio(r["found"], table) >= least_ratio))))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each fixed pattern, and where all of them are.

    Models are learned from ``labelled_strings`` of the same documents.
    """
    ratio = fit_markov_ratio(labelled_strings(docs))
    found = docs.select("doc_id", secret_spans(F.col("text"), ratio).alias("s"))

    def count(kind: str) -> Column:
        return F.size(F.filter("s", lambda s: s["rank"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    fixed = F.filter("s", lambda s: s["rank"] < KINDS.index("random"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(_listed(fixed), 256).alias("base_sha256"),
        _listed(F.col("s")).alias("spans"), count("random"))


def mask_secrets(
    docs: DataFrame, text_col: str = "text", mask: str = "[secret]", length_col: str | None = None
) -> DataFrame:
    """The documents with each secret replaced by ``mask``; other columns unchanged.

    A column ``length_col``, if named, gets the new number of characters.
    Secrets that overlap are replaced together.  A null text stays null, and
    a document without secrets keeps its exact text.
    """
    ratio = fit_markov_ratio(labelled_strings(docs, text_col))
    text = F.col(text_col)

    def replaced(edges: Column, open_before: Column, data: Column) -> Column:
        last = edges[F.size(edges) - 1]
        # A secret that starts outside all others closes the clean text before it.
        parts = F.transform(edges, lambda e, i: F.when(open_before[i] == 0, F.when(
            i == 0, F.concat(_cut(data, F.lit(0), e["at"] + e["extra"], F.lit(0)), F.lit(mask))).otherwise(let(
                edges[i - 1], lambda s: F.concat(
                    _cut(data, s["at"] + s["extra"], e["at"] + e["extra"], F.lit(0)), F.lit(mask))))))
        return F.concat(F.concat_ws("", parts), _cut(data, last["at"] + last["extra"], F.octet_length(data), F.lit(0)))

    def masked(spans: Column) -> Column:
        return F.when(F.size(spans) == 0, text).otherwise(let(F.sort_array(_edges(spans, 1)), lambda edges: let(
            _totals(F.transform(edges, lambda e: e["by"])), lambda before: let(
                text.cast("binary"), lambda data: replaced(edges, before, data)))))

    clean = docs.withColumn(text_col, F.when(text.isNotNull(), let(secret_spans(text, ratio), masked)))
    if length_col is None:
        return clean
    return clean.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
