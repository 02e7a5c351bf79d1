import hashlib

from pyspark.sql import functions as F

from blotter.operators.graph import EntitySet, build_entity_set
from blotter.operators.sync import SnapshotStore
from blotter.plans.photos import scan_image_folder, subject_photos
from blotter.sources import files


def test_subject_photos_from_many_small_files(spark, tmp_path, monkeypatch):
    """Tasks stay few however many files there are, and photos reach known subjects by either way."""
    monkeypatch.setattr(files, "TASKS_PER_CORE", 1)
    tree, flat = tmp_path / "tree", tmp_path / "flat"
    (tree / "2015").mkdir(parents=True)
    flat.mkdir()
    for i in range(300):  # made-up bytes, no real images
        (tree / "2015" / f"{i}.jpg").write_bytes(b"tree %d" % i)
        (flat / f"s{i % 3}.{i}.jpg").write_bytes(b"flat %d" % i)
    by_name = scan_image_folder(spark, str(flat))
    assert by_name.count() == 300
    assert by_name.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism

    index = spark.createDataFrame([(str(i), f"s{i % 3}", f"2015/{i}.jpg", i) for i in range(301)], "Image_ID string, Index_ID string, ExtractFilePath string, Captured long")
    store = SnapshotStore(spark, str(tmp_path / "store"))
    subjects = spark.createDataFrame([("s0",), ("s1",), ("s9",)], "mni string")
    store.publish({"subject": ("entity", build_entity_set([(subjects, [EntitySet("subject", {"mni": F.col("mni")})])]), ["mni"])})
    found = {r.mni: sorted(r.photo_hashes or []) for r in subject_photos(index, str(tree), store, by_name).collect()}
    expected = {f"s{s}": sorted(hashlib.sha256(b"%s %d" % (kind, i)).hexdigest() for i in range(s, 300, 3) for kind in (b"tree", b"flat")) for s in (0, 1)}
    assert found == expected | {"s9": []}
    assert store.current("photo").count() == 400
