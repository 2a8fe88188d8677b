"""Document lengths from flat token files that have no index.

Such a file is nothing but token ids of fixed width, with an end-of-document id after each
document. Spark's text reader, with the first byte of that id as line separator, lets many tasks
share a large file, each holding a small part of it. The parts are cut into blocks, and each block is
searched for the id in vectorised passes. Adding up the blocks' sizes tells where each lies in its
file, and so which of the places found are whole ids. Documents that cross block boundaries are put
together by a running maximum over the blocks' last separators.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.tokens import forget_words

#: Spark's text reader leaves out these bytes at the start of a file.
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def _blocks(batches: Iterator[pa.RecordBatch], mark: bytes, most: int) -> Iterator[tuple[int, int, bytes]]:
    """The bytes of each split in blocks of about ``most`` bytes, with the split's file and start."""
    place, held, size = None, [], 0
    for batch in batches:
        file, split = (batch.column(i).to_numpy() for i in (0, 1))
        cuts = np.flatnonzero((file[1:] != file[:-1]) | (split[1:] != split[:-1])) + 1
        for a, b in pairwise([0, *cuts.tolist(), batch.num_rows]):
            if a == b:
                continue
            here = (int(file[a]), int(split[a]))
            if held and (here != place or size >= most):
                yield *place, b"".join(held)
                held, size = [], 0
            lines = pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), batch.column(2).slice(a, b - a))
            place = here
            held += [pc.binary_join(lines, mark)[0].as_py(), mark]
            size += len(held[-2]) + 1
    if held:
        yield *place, b"".join(held)


def document_lengths(spark: SparkSession, folder: str, end_id: int, width: int = 2,
                     block_bytes: int = 4 << 20) -> DataFrame:
    """``(file, document, start, n_tokens, ended)`` for every document of the files in ``folder``.

    Ids are little-endian unsigned integers of ``width`` bytes. ``document`` counts from 0 in
    each file, ``start`` is the number of ids before the document in its file, and ``n_tokens``
    doesn't count the end id. Ids after the last separator are a document with ``ended`` false;
    a document may be empty. Bytes that don't fill an id at the end of a file are ignored. Files may
    be of any size; a task searches about ``block_bytes`` at once.
    """
    end = end_id.to_bytes(width, "little")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()  # the same workers may have encoded these files
        for block, (file, split, data) in enumerate(_blocks(batches, end[:1], block_bytes)):
            raw, places = np.frombuffer(data, np.uint8), max(0, len(data) - width + 1)
            found = raw[:places] == end[0]
            for i in range(1, width):
                found &= raw[i:places + i] == end[i]
            yield pa.RecordBatch.from_pydict({
                "key": [file], "split": [split], "block": [block], "bytes": [len(data)], "at": [np.flatnonzero(found)],
                "head": [data[:width - 1]], "tail": [data[places:]]})

    files = spark.read.format("binaryFile").load(folder).where(F.col("length") >= width) \
        .select(F.xxhash64(F.input_file_name()).alias("key"), F.col("path").alias("file"), "length",
                F.floor(F.col("length") / width).alias("ids"))
    lines = spark.read.option("lineSep", end[:1].decode("latin-1")).option("encoding", "ISO-8859-1").text(folder)
    found = lines.select(F.xxhash64(F.input_file_name()).alias("key"), F.input_file_block_start().alias("split"),
                         F.col("value").cast("binary").alias("line")) \
        .mapInArrow(search, "key long, split long, block long, bytes long, at array<long>, head binary, tail binary")

    order = Window.partitionBy("key").orderBy("split", "block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    lost = F.when(F.sum("bytes").over(Window.partitionBy("key")) < F.col("length"), F.lit(_BYTE_ORDER_MARK)) \
        .otherwise(F.lit(b""))
    tails = F.aggregate(F.collect_list("tail").over(order.rowsBetween(-width, -1)), F.lit(b""), lambda a, b: F.concat(a, b))
    placed = files.join(found, "key", "left").select(
        "file", "ids", "split", "block", "at", "head",
        (F.octet_length(lost) + F.coalesce(F.sum("bytes").over(before), F.lit(0))).alias("first"),
        F.when(F.row_number().over(order) == 1, lost).otherwise(F.substring(tails, 1 - width, width - 1)).alias("earlier"))
    # An end id that begins in one block and ends in another is in neither: look at the bytes where they meet.
    seam = F.filter(F.sequence(F.lit(0), F.lit(width + len(_BYTE_ORDER_MARK))), lambda i: F.substring(
        F.concat("earlier", "head"), i + 1, F.lit(width)) == F.lit(end))
    places = F.concat(F.transform(seam, lambda i: F.col("first") - F.octet_length("earlier") + i),
                      F.transform("at", lambda i: F.col("first") + i))
    whole = F.filter(places, lambda i: (i % width == 0) & (i < F.col("ids") * width))
    ends_at = placed.select("file", "ids", "split", "block", F.transform(
        F.coalesce(whole, F.array().cast("array<long>")), lambda i: F.floor(i / width)).alias("at"))

    order = Window.partitionBy("file").orderBy("split", "block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    last = F.lead("file").over(order).isNull()
    stitched = ends_at.select(
        "file", "ids", "at", last.alias("last"),
        (F.coalesce(F.max(F.array_max("at")).over(before), F.lit(-1)) + 1).alias("start"),
        F.coalesce(F.sum(F.size("at")).over(before), F.lit(0)).alias("documents"))
    rest = F.coalesce(F.array_max("at") + 1, F.col("start"))
    ends = F.when(F.col("last") & (rest < F.col("ids")), F.concat("at", F.array("ids"))).otherwise(F.col("at"))
    starts = F.concat(F.array("start"), F.transform("at", lambda x: x + 1))
    # Both arrays are built once a block and then read side by side.
    listed = stitched.select("file", "documents", F.size("at").alias("ended"), starts.alias("first"), ends.alias("end")) \
        .select("file", "documents", "ended", F.posexplode(F.arrays_zip("first", "end")).alias("i", "d"))
    return listed.where(F.col("d.end").isNotNull()).select(
        "file", (F.col("documents") + F.col("i")).alias("document"), F.col("d.first").alias("start"),
        (F.col("d.end") - F.col("d.first")).alias("n_tokens"), (F.col("i") < F.col("ended")).alias("ended"))
