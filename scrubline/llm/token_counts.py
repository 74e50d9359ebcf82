"""Document lengths in flat files of token ids.

Training corpora are often stored as plain arrays of token ids, documents one
after the other, each ended by a separator id, without an index. The files are
scanned in blocks, each on its own; a running maximum over the blocks' last
separators then gives the documents that cross block borders their beginnings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scrubline.llm.storage import stored

BLOCK_TOKENS = 1 << 22


def count_tokens(spark: SparkSession, path: str, separator: int, dtype: str = "uint16", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the files at ``path``: file, begin (in tokens), n_tokens, ended.

    ``dtype`` is the tokens' numpy type, such as ``uint16`` or ``<u4``. The
    separator is not counted. Two separators in a row stand for an empty
    document. Tokens after a file's last separator are a document that has not
    ended. An empty file has no document. A file that ends within a token
    raises an error. The files are opened with pyarrow, which reads local
    paths and those of HDFS, S3 and Google Cloud Storage.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    files = stored(files.select(F.col("path").alias("file"), (F.col("length") / width).alias("size")), "token-files")
    broken = files.where("size != floor(size)").first()
    if broken:
        raise ValueError(f"{broken['file']} does not hold a whole number of {dtype} tokens")
    sizes = files.select("file", F.col("size").cast("long").alias("size"))
    blocks = sizes.select("file", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_tokens).cast("long"))).alias("block"))
    tasks = max(1, min(blocks.count(), 20_000))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, size, block in zip(batch["file"], batch["size"], batch["block"]):
                store, inner = fs.FileSystem.from_uri(file)
                with store.open_input_file(inner) as stream:
                    stream.seek(block * width)
                    tokens = np.frombuffer(stream.read(min(block_tokens, size - block) * width), dtype)
                ends = np.flatnonzero(tokens == separator) + block
                begins = np.concatenate(([-1], ends[:-1] + 1))[: len(ends)]
                yield pd.DataFrame({"file": file, "block": block, "begin": begins, "stop": ends})

    # begin is -1 for the first document that ends in a block: it may have begun in an earlier one.
    spread = blocks.repartition(tasks, "file", "block")
    found = stored(spread.mapInPandas(scan, "file string, block long, begin long, stop long"), "separators")
    edges = found.groupBy("file", "block").agg(F.min("stop").alias("stop"), F.max("stop").alias("last"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    crossing = edges.select("file", F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("begin"), "stop")
    inner = found.where("begin >= 0").select("file", "begin", "stop")
    ended = inner.union(crossing).select("file", "begin", (F.col("stop") - F.col("begin")).alias("n_tokens"), F.lit(True).alias("ended"))
    last = edges.groupBy("file").agg((F.max("last") + 1).alias("begin"))
    rest = sizes.join(last, "file", "left").withColumn("begin", F.coalesce("begin", F.lit(0)))
    rest = rest.where("begin < size").select("file", "begin", (F.col("size") - F.col("begin")).alias("n_tokens"), F.lit(False).alias("ended"))
    return ended.union(rest)
