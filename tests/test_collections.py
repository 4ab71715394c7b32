"""Collections of JSON arrays: what is written comes back, in few files."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.sources.collections import read_collection, write_collection


def test_files_follow_the_number_of_records_and_not_their_numbering(spark, tmp_path):
    rows = [(i * 5000, "busy" if i % 4 else None, f"r{i}", None if i % 3 else i / 2) for i in range(400)]
    records = spark.createDataFrame(rows, "_seq long, _day string, id string, amount double")
    for per_file, most in ((1000, 2), (100, 4)):
        path = str(tmp_path / str(per_file))
        write_collection(records, path, F.col("_day"), F.col("_seq"), per_file=per_file)
        back = read_collection(spark, path, "id string, amount double")
        assert len(back.inputFiles()) <= most
        assert sorted((r.id, r.amount) for r in back.collect()) == sorted((r[2], r[3]) for r in rows)
