"""Tables written between the steps of a job."""

import gc
import glob
import os
import time

from pyspark.sql import functions as F

from blotter.session import FREE_SHUFFLES, new_run_dir, written


def test_written_keeps_rows_and_frees_shuffles(spark):
    def shuffles():
        local = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {f for folder in local for f in glob.glob(os.path.join(folder, "*", "shuffle_*"))}

    # Shuffles of data frames that nothing holds any more are deleted at some garbage collection: here, not during the test.
    before = None
    while before != (before := shuffles()):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)
    setting = spark.conf.get(FREE_SHUFFLES)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    rows = written(counts, f"{new_run_dir(spark, 'session_test')}/counts", compression="zstd")
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, counts.collect()))
    assert spark.conf.get(FREE_SHUFFLES) == setting
    again = shuffles()
    written(counts, f"{new_run_dir(spark, 'session_test')}/counts")
    assert not shuffles() - again and before <= again
