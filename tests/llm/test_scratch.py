"""Intermediate tables are readable inside their block and leave no files behind."""

import os
import time

from pyspark.sql import functions as F

from fleetcost.llm.scratch import scratch_table


def test_scratch_table_is_removed_after_its_block(spark):
    with scratch_table(spark.range(5)) as table:
        folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
        assert table.count() == 5
        assert os.path.isdir(folder)
    assert not os.path.exists(folder)


def test_shuffle_files_of_finished_steps_do_not_pile_up(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = []
    for _ in range(4):
        with scratch_table(spark.range(1000).repartition(8, "id").groupBy((F.col("id") % 7).alias("k")).count()):
            pass
        time.sleep(1)
        files.append(blocks.getAllFiles().size())
    assert max(files) <= files[0], files
