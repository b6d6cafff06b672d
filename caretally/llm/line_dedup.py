"""Removes passages of whole lines that repeat anywhere in a corpus, with built-in functions only.

Lines are grouped into chunks by their content: a chunk ends where a rolling hash over the line
hashes has a local minimum, so a passage is cut alike wherever it stands. A chunk that repeats is an
anchor. Near the edges of a passage the cuts depend on what surrounds it, so the match is extended
from there, line by line, as far as the rolling window repeats too. A passage of a few long lines
may hold no whole chunk, and needs none if it has enough words. Chunks and windows are counted by
hash, and the bytes of those that share one are compared before anything is removed.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.llm.expressions import bind, select_corpus, count_below
from caretally.llm.lookups import skewed_join
from caretally.operators.partitioning import shuffle_partitions
from caretally.sources.parquet import stage

# A chunk with more copies is compared in several groups, each of which gets the first copy.
COPIES_PER_GROUP = 100
# One task sends out that copy. Once there are enough groups to spread evenly, they grow instead.
GROUPS_PER_PARTITION = 16

_WHITE_SPACE = " \t\v\f\r"


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, window: int = 2, short_words: int = 50
) -> DataFrame:
    """Cut every passage of lines that also starts earlier, by ``doc_id`` and then position.

    Returns per row ``doc_id``, the remaining ``text``, ``n_lines`` before, ``n_removed_lines`` and
    the ``removed`` spans of lines, counted from 0 with ``stop`` excluded. Lines end at ``\\n``.
    A line always stays where it first occurs.

    A chunk has at least ``min_lines`` lines, and the rolling hash covers ``window``. A passage
    is a stretch in which every line lies in a repeated run of ``min_lines`` lines, or repeats and
    has over ``short_words`` words. It goes if it holds a repeated chunk or has over ``short_words``
    words in all. Blank lines count for nothing: those around a passage stay, those within it go.

    Texts are read whole, however long. A null text becomes empty, and so does a text that loses all
    its lines. Rows with the same id and text are one document and get the same result. Null ids
    come first.
    """
    if min_lines < 2 or not 1 <= window <= 64 or short_words < 0:
        raise ValueError(
            "min_lines must be at least 2, window 1 to 64, and short_words at least 0"
        )
    keyed = select_corpus(docs).withColumn("doc", _document_key())
    spans = bind(
        _non_blank_lines(),
        lambda lines: _candidates(lines, min_lines, window, short_words),
    )
    candidates = stage(keyed.select("doc_id", "doc", F.inline(spans)))
    # Both joins below read this one shuffle of the texts.
    texts = keyed.repartition("doc")
    repeats = _verify_duplicates(texts, _find_duplicate_candidates(candidates))
    no_spans = F.array().cast("array<struct<start: int, stop: int>>")
    removed = F.when(F.isnull("passages"), no_spans).otherwise(
        _removable_passages(short_words)
    )
    remaining = bind(
        _split_lines(), lambda lines: _remove_spans(lines, F.col("removed"))
    )
    return (
        texts.join(repeats.hint("shuffle_hash"), "doc", "left")
        .withColumn("removed", removed)
        .select(
            "doc_id",
            F.when(F.size("removed") == 0, F.col("text"))
            .otherwise(remaining)
            .alias("text"),
            F.size(_split_lines()).cast("long").alias("n_lines"),
            F.aggregate(
                "removed",
                F.lit(0).cast("long"),
                lambda total, span: total + span.stop - span.start,
            ).alias("n_removed_lines"),
            "removed",
        )
    )


def chunk_hash(line_hashes: Column) -> Column:
    """The hash by which chunks are counted."""
    return F.xxhash64(line_hashes)


def _document_key() -> Column:
    """A key of id and text. It is declared not null, or an inner join would filter its side."""
    spelled = F.concat(F.concat_ws("", "doc_id"), F.lit(":"), "text")
    return F.coalesce(F.unhex(F.md5(spelled)), F.lit(b""))


def _split_lines() -> Column:
    return F.split("text", "\n")


def _is_non_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(_WHITE_SPACE)) != ""


def _non_blank_lines() -> Column:
    return F.filter(_split_lines(), _is_non_blank)


def _slice_by_span(values: Column, span: Column) -> Column:
    return F.transform(F.sequence(span.start, span.stop - 1), lambda at: values[at])


def _span_text(lines: Column, span: Column) -> Column:
    return F.array_join(_slice_by_span(lines, span), "\n")


def _has_more_words(text: Column, count: int) -> Column:
    return text.rlike(rf"^\s*+(?:\S++\s++){{{count}}}\S")


def _make_span(start: Column, stop: Column) -> Column:
    return F.struct(start.alias("start"), stop.alias("stop"))


def _spans_between_gaps(lines: Column, pauses: Column, resumptions: Column) -> Column:
    """The spans from the first line to the last that stop at each pause and start again."""
    starts = F.concat(F.lit([0]), resumptions)
    stops = F.concat(pauses, F.array(F.size(lines)))
    return F.zip_with(starts, stops, _make_span)


def _sliding_spans(lines: Column, length: int) -> Column:
    """Every span of ``length`` lines."""
    spans = F.transform(lines, lambda _, at: _make_span(at, at + length))
    return F.filter(spans, lambda span: span.stop <= F.size(lines))


def _merged(spans: Column) -> Column:
    """The lines of the given spans as sorted spans that neither overlap nor touch."""

    # With starts and stops each sorted, a gap lies wherever a stop is before the next start.
    def between_gaps(ends: Column) -> Column:
        last = F.size(ends) - 1
        opening = F.filter(
            ends, lambda own, at: (at == 0) | (F.get(ends, at - 1).stop < own.start)
        )
        closing = F.filter(
            ends, lambda own, at: (at == last) | (own.stop < F.get(ends, at + 1).start)
        )
        return F.zip_with(opening.start, closing.stop, _make_span)

    ends = F.zip_with(F.sort_array(spans.start), F.sort_array(spans.stop), _make_span)
    return bind(ends, between_gaps)


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """A cyclic polynomial over the hash of each line and those of the lines before it."""

    def rolled(own: Column, at: Column) -> Column:
        for back in range(1, window):
            earlier = F.coalesce(F.get(hashes, at - back), F.lit(0))
            rotated = F.shiftleft(earlier, back).bitwiseOR(
                F.shiftrightunsigned(earlier, 64 - back)
            )
            own = own.bitwiseXOR(rotated)
        return own

    return F.transform(hashes, rolled)


def _chunk_boundaries(rolling: Column, min_lines: int) -> Column:
    """For each number of lines from 0, whether a chunk ends after it.

    One does at both ends of the text, and at each local minimum that leaves no end too short.
    """

    def is_cut(cut: Column) -> Column:
        own = F.get(rolling, cut - 1)
        lowest = (
            (own < F.get(rolling, cut - 1 - away))
            & (own <= F.get(rolling, cut - 1 + away))
            for away in range(1, min_lines)
        )
        is_end = (cut == 0) | (cut == F.size(rolling))
        return is_end | reduce(
            and_, lowest, cut.between(min_lines, F.size(rolling) - min_lines)
        )

    return F.transform(F.sequence(F.lit(0), F.size(rolling)), is_cut)


def _candidates(lines: Column, min_lines: int, window: int, short_words: int) -> Column:
    """``start``, ``stop``, ``is_chunk`` and ``hash`` of each chunk, window and long line."""

    def hashed_spans(hashes: Column, boundaries: Column) -> Column:
        inner = F.filter(
            F.transform(lines, lambda _, at: at), lambda at: (at > 0) & boundaries[at]
        )
        chunks = bind(inner, lambda cuts: _spans_between_gaps(lines, cuts, cuts))
        singles = _sliding_spans(lines, 1)
        spans = F.concat(
            # A chunk of the least length is among the windows.
            F.filter(chunks, lambda span: span.stop - span.start > min_lines),
            _sliding_spans(lines, min_lines),
            F.filter(
                singles, lambda span: _has_more_words(lines[span.start], short_words)
            ),
        )

        def described(span: Column) -> Column:
            marked = span.withField(
                "is_chunk", boundaries[span.start] & boundaries[span.stop]
            )
            return marked.withField("hash", chunk_hash(_slice_by_span(hashes, span)))

        return F.transform(spans, described)

    def cut(hashes: Column) -> Column:
        found = bind(
            _rolling_hashes(hashes, window),
            lambda rolled: _chunk_boundaries(rolled, min_lines),
        )
        return bind(found, lambda boundaries: hashed_spans(hashes, boundaries))

    return bind(F.transform(lines, lambda line: F.xxhash64(line)), cut)


def _find_duplicate_candidates(chunks: DataFrame) -> DataFrame:
    """Per document, its chunks whose hash repeats, each with the groups to compare it in."""
    place = F.struct("doc_id", "doc", "start")
    repeated = stage(
        chunks.groupBy("hash")
        .agg(F.count("*").alias("copies"), F.min(place).alias("first"))
        .filter("copies > 1")
    )
    most_groups = GROUPS_PER_PARTITION * shuffle_partitions(chunks)
    n_groups = F.least(F.ceil(F.col("copies") / COPIES_PER_GROUP), F.lit(most_groups))
    own_group = F.pmod(F.xxhash64("doc", "start"), n_groups)
    is_first = place.eqNullSafe(F.col("first"))
    suspect = F.struct(
        "start",
        "stop",
        "is_chunk",
        "hash",
        F.when(is_first, 0).otherwise(own_group).alias("first_group"),
        F.when(is_first, n_groups - 1).otherwise(own_group).alias("last_group"),
    )
    found = skewed_join(chunks, repeated, "hash")
    return found.groupBy("doc").agg(F.collect_set(suspect).alias("suspects"))


def _verify_duplicates(texts: DataFrame, suspects: DataFrame) -> DataFrame:
    """Per document, the spans whose bytes equal those of an earlier one, merged into ``passages``.

    ``anchors`` are the sorted starts of the chunks among them.
    """
    with_bytes = bind(
        _non_blank_lines(),
        lambda lines: F.transform(
            "suspects", lambda span: span.withField("passage", _span_text(lines, span))
        ),
    )
    same_bytes = Window.partitionBy("hash", "group", "passage").orderBy(
        "doc_id", "doc", "start"
    )
    return (
        texts.join(suspects.hint("shuffle_hash"), "doc")
        .select("doc_id", "doc", F.inline(with_bytes))
        .withColumn("group", F.explode(F.sequence("first_group", "last_group")))
        .withColumn("place", F.dense_rank().over(same_bytes))
        .filter("place > 1")
        .groupBy("doc")
        .agg(
            _merged(F.collect_set(F.struct("start", "stop"))).alias("passages"),
            F.sort_array(
                F.collect_set(F.when(F.col("is_chunk"), F.col("start")))
            ).alias("anchors"),
        )
    )


def _removable_passages(short_words: int) -> Column:
    """The row's passages that have an anchor or are long, with blank lines counted in again."""

    def has_anchor(span: Column) -> Column:
        anchors = F.col("anchors")
        return F.get(anchors, count_below(anchors, span.start)) < span.stop

    def chosen(lines: Column, numbers: Column) -> Column:
        def in_text(span: Column) -> Column:
            return _make_span(numbers[span.start], numbers[span.stop - 1] + 1)

        def goes(span: Column) -> Column:
            return has_anchor(span) | _has_more_words(
                _span_text(lines, in_text(span)), short_words
            )

        return F.transform(F.filter("passages", goes), in_text)

    def among(lines: Column) -> Column:
        filled = F.filter(
            F.transform(lines, lambda _, at: at), lambda at: _is_non_blank(lines[at])
        )
        return bind(filled, lambda numbers: chosen(lines, numbers))

    return bind(_split_lines(), among)


def _remove_spans(lines: Column, removed: Column) -> Column:
    gaps = _spans_between_gaps(lines, removed.start, removed.stop)
    kept = F.filter(gaps, lambda gap: gap.start < gap.stop)
    return F.array_join(F.transform(kept, lambda gap: _span_text(lines, gap)), "\n")
