"""I-Match fingerprints: hashes of a document's mid-frequency terms under randomised lexicon subsets.

Only terms whose inverse document frequency lies within a band count. A subset
takes each of them with a chance that falls with the number of terms in the
document, so that it holds one or two of them and outlives edits elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import spare, stored

#: Shares of all documents between which a term's document frequency must lie.
RAREST, COMMONEST = 0.003, 0.2
SUBSETS = 16
SPACES = r"[\x20\x09-\x0D]+"
#: Documents whose neighbours are looked up together, on average.
RANGE = 1024


def _terms(text: Column) -> Column:
    """Hashes of the distinct lower-cased words of a text; null texts have none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACES), "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def two_places(terms: list[int]) -> list[int]:
    """A table that holds each term in one of two places, told by its low and its high half; 0 is empty.

    A term that finds its place taken moves the one there to its other place.
    """
    bits = max(4, (2 * len(terms)).bit_length())
    while True:
        table, mask = [0] * (1 << bits), (1 << bits) - 1
        for term in terms:
            at = term & mask
            for _ in range(200):
                term, table[at] = table[at], term
                if not term:
                    break
                at ^= (term & mask) ^ ((term >> 32) & mask)
            else:
                break
        else:
            return table
        bits += 1


def fit_lexicon(docs: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> str:
    """The terms within the band, counted over all documents, as ``two_places`` of decimal numbers joined by commas.

    Their number is at most the mean number of distinct terms of a document,
    divided by ``rarest``, however many documents and different terms there are.
    """
    total = docs.count()
    terms = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
    band = terms.filter(F.col("count").between(rarest * total, commonest * total)).select("term")
    return ",".join(map(str, two_places(sorted(band.toArrow().column("term").to_pylist()))))


def with_fingerprint(docs: DataFrame, text: str, out: str, lexicon: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as ``out``: ``level``, ``fine`` and ``coarse`` subset hashes.

    At ``level`` the lexicon falls into ``2**level`` random subsets, about two for
    each of the document's terms; ``fine`` hashes its sorted terms in the first
    ``SUBSETS`` of them and ``coarse`` in as many of half their number. A subset
    without terms has an empty hash. A text with no term in the band uses all its
    terms; null and empty texts have none. An existing column ``out`` is replaced.
    """
    words, mask = F.split(F.lit(lexicon), ",").cast("array<bigint>"), lexicon.count(",")
    every, band, level, parts, near = (spare(docs, name) for name in ("_all", "_band", "_level", "_parts", "_near"))

    def in_band(term: Column) -> Column:
        places = (term, F.shiftrightunsigned(term, 32))
        first, second = (F.get(words, p.bitwiseAND(F.lit(mask)).cast("int")) == term for p in places)
        return first | second

    place = lambda term: F.shiftright(F.shiftrightunsigned(term, 32) * F.col(parts), 32)

    def hashes(halves: int) -> Column:
        def one(number: Column) -> Column:
            inside = F.filter(near, lambda t: F.shiftright(t["place"], halves) == number)
            return F.when(F.size(inside) == 0, "").otherwise(F.substring(F.hex(F.xxhash64(inside)), -6, 6))

        return F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), one)

    return (
        docs.withColumn(every, _terms(F.col(text)))
        .withColumn(band, F.filter(every, in_band))
        .withColumn(band, F.when(F.size(band) > 0, F.col(band)).otherwise(F.col(every)))
        .withColumn(level, F.ceil(F.log2(F.greatest(2 * F.size(band), F.lit(2)))).cast("int"))
        .withColumn(parts, F.call_function("shiftleft", F.lit(1).cast("long"), F.col(level)))
        .withColumn(near, F.filter(band, lambda term: place(term) < 2 * SUBSETS))
        .withColumn(near, F.array_sort(F.transform(near, lambda term: F.struct(term.alias("term"), place(term).cast("int").alias("place")))))
        .withColumn(out, F.struct(F.col(level).alias("level"), hashes(0).alias("fine"), hashes(1).alias("coarse")))
        .drop(every, band, level, parts, near)
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes, from 0 to 1, among the subsets in which either document has terms.

    Levels one apart compare the coarse subsets of the higher with the fine ones
    of the lower; documents further apart in length are unlike. Two documents
    without any terms are equal.
    """
    pairs = (
        F.when(a["level"] == b["level"], F.arrays_zip(a["fine"].alias("x"), b["fine"].alias("y")))
        .when(a["level"] == b["level"] + 1, F.arrays_zip(a["coarse"].alias("x"), b["fine"].alias("y")))
        .when(a["level"] + 1 == b["level"], F.arrays_zip(a["fine"].alias("x"), b["coarse"].alias("y")))
    )
    used = F.filter(pairs, lambda p: (p["x"] != "") | (p["y"] != ""))
    share = F.size(F.filter(used, lambda p: p["x"] == p["y"])) / F.size(used)
    return F.when(pairs.isNull(), 0.0).when(F.size(used) == 0, (a == b).cast("double")).otherwise(share)


def as_text(fingerprint: Column) -> Column:
    return F.concat_ws(":", fingerprint["level"], F.array_join(fingerprint["fine"], ","), F.array_join(fingerprint["coarse"], ","))


def with_next(rows: DataFrame, columns: list[str], prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Apply ``prepare`` to each row and add ``next_`` columns from the row with the next lower ``doc_id``.

    After the last row comes the first. Rows without a ``doc_id`` come last; which
    of several rows with one ``doc_id`` comes first is open.

    Rows meet within ranges of ids, as wide as hold ``RANGE`` rows on average. The first
    row of the following range joins each range as its last, so no order over all
    rows is needed.
    """
    part, guest, before = (spare(rows, name) for name in ("_range", "_guest", "_before"))
    least, most, n = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1, (most - least + 1) * RANGE // n) if most is not None else 1
    rows = rows.withColumn(part, F.coalesce(F.floor((F.col("doc_id") - F.lit(least)) / width), F.lit(-1)).cast("long"))
    down = Window.orderBy(F.desc(part))
    heads = rows.groupBy(part).agg(F.max("doc_id").alias("doc_id"))
    heads = heads.select("doc_id", F.coalesce(F.lag(part).over(down), F.min(part).over(Window.partitionBy())).alias(before))
    heads = stored(heads, "range_heads")
    same = rows["doc_id"].eqNullSafe(heads["doc_id"])
    # Of rows that share the first id of a range, one goes along.
    first = rows.join(heads, same).select(*(rows[c] for c in rows.columns if c != part), F.col(before).alias(part)).dropDuplicates([part])
    order = Window.partitionBy(part).orderBy(guest, F.desc("doc_id"))
    return (
        prepare(rows).withColumn(guest, F.lit(False))
        .unionByName(prepare(first).withColumn(guest, F.lit(True)))
        .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
        .filter(~F.col(guest))
        .drop(part, guest)
    )


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, a copy whose last third comes from the next document, and compare both.

    Takes ``doc_id, text``; null texts are empty. ``near_edited`` and ``near_next``
    are the likeness of a document's fingerprint to that of the copy and to that of
    the document with the next lower ``doc_id``.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = fit_lexicon(docs)
    pairs = with_next(docs, ["text", "print"], lambda rows: with_fingerprint(rows, "text", "print", lexicon))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - third), F.left("next_text", third))
    pairs = pairs.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", edited).drop("text", "next_text")
    return with_fingerprint(pairs, "edited", "edited_print", lexicon).select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
