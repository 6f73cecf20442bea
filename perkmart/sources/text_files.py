"""Read text file lines with their byte offsets, which Spark's text source does not expose."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from perkmart.sources.scratch import create_small_df

_INPUT = "org.apache.hadoop.mapreduce.lib.input"
_IO = "org.apache.hadoop.io"
_SCHEMA = "file string, block long, offset long, line string"


class TextFiles:
    """Read a file, directory or glob pattern using Hadoop's line reader."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        # An unbounded split size yields one split per file, formatted as path:0+bytes.
        splits = self._java(f"{_INPUT}.TextInputFormat")().getSplits(
            self._job([path], 1 << 62)
        )
        parsed_splits = (
            split.toString().rpartition(":0+") for split in splits.toArray()
        )
        self._sizes = {file: int(size) for file, _, size in parsed_splits}

    def paths(self) -> list[str]:
        return sorted(self._sizes)

    def lines(self, paths: Sequence[str]) -> DataFrame:
        """Read each ``line`` with its ``file``, input split start (``block``) and byte ``offset``.

        LF is the only line delimiter. A leading byte-order mark is dropped, but counts in offsets.
        """
        if not paths:
            return create_small_df(self.spark, [], _SCHEMA)
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        job = self._job(
            escaped_paths, self._block_bytes(sum(map(self._sizes.get, paths)))
        )
        class_names = f"{_INPUT}.TextInputFormat", f"{_IO}.LongWritable", f"{_IO}.Text"
        classes = (
            self._java(class_name)._java_lang_class for class_name in class_names
        )
        pair_rdd = self.spark._jsc.newAPIHadoopRDD(
            job.getConfiguration(), *classes
        ).rdd()
        # Mirror PySpark's newAPIHadoopRDD, but without serializing the rows to Python.
        converter = self._java("org.apache.spark.api.python.WritableToJavaConverter")(
            None
        )
        hadoop_util = self._java("org.apache.spark.api.python.PythonHadoopUtil")
        encoders = self._java("org.apache.spark.sql.Encoders")
        dataset = self.spark._jsparkSession.createDataset(
            hadoop_util.convertRDD(pair_rdd, converter, converter),
            encoders.tuple(encoders.LONG(), encoders.STRING()),
        )
        return DataFrame(dataset.toDF(), self.spark).selectExpr(
            "input_file_name() as file",
            "input_file_block_start() as block",
            "_1 as offset",
            "_2 as line",
        )

    def text_bytes(self, paths: Sequence[str]) -> int:
        """Return the total uncompressed size in bytes. Only compressed files need a scan."""
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        codec_factory = self._java(f"{_IO}.compress.CompressionCodecFactory")(
            hadoop_conf
        )
        path_class = self._java("org.apache.hadoop.fs.Path")
        compressed = {
            path for path in paths if codec_factory.getCodec(path_class(path))
        }
        total_bytes = sum(self._sizes[path] for path in paths if path not in compressed)
        if compressed:
            size_df = self.lines(sorted(compressed)).selectExpr(
                "sum(octet_length(line) + 1)"
            )
            total_bytes += size_df.first()[0] or 0
        return total_bytes

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _block_bytes(self, total_bytes: int) -> int:
        """Return the split size that Spark's built-in file sources would choose."""
        sql_conf = self.spark._jsparkSession.sessionState().conf()
        bytes_per_core = total_bytes // self.spark.sparkContext.defaultParallelism
        return min(
            sql_conf.filesMaxPartitionBytes(),
            max(sql_conf.filesOpenCostInBytes(), bytes_per_core),
        )

    def _job(self, patterns: Sequence[str], split_bytes: int):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        hadoop_conf.set("textinputformat.record.delimiter", "\n")
        job = self._java("org.apache.hadoop.mapreduce.Job").getInstance(hadoop_conf)
        input_format = self._java(f"{_INPUT}.FileInputFormat")
        path_class = self._java("org.apache.hadoop.fs.Path")
        paths = self.spark.sparkContext._gateway.new_array(path_class, len(patterns))
        paths[:] = list(map(path_class, patterns))
        input_format.setInputPaths(job, paths)
        input_format.setInputDirRecursive(job, True)
        input_format.setMinInputSplitSize(job, split_bytes)
        input_format.setMaxInputSplitSize(job, split_bytes)
        return job
