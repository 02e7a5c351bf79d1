"""Subject photos: an index of image files to subjects, looked up, audited and attached.

Image bytes never go through the Spark driver or a broadcast: files are read with
Spark's ``binaryFile`` source and joined on their relative path.
"""

from __future__ import annotations

import re
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import clean
from blotter.operators.graph import EntitySet, build_entity_set
from blotter.operators.joins import attach_files, first_per_key, lookup_audit
from blotter.operators.sync import SnapshotStore
from blotter.session import discard, new_run_dir, written
from blotter.sources.files import read_files, read_images, read_table

INDEX, BOOKINGS = "photo_index", "jail_bookings"


def photo_lookup_first(spark: SparkSession, base: str) -> DataFrame:
    """Each image's subject and path from its first index row (earliest capture, then smallest subject)."""
    idx = read_table(spark, base, INDEX)
    win = first_per_key(idx, clean("Image_ID"), [F.col("Captured"), clean("Index_ID")],
                        {"subject": clean("Index_ID"), "path": clean("ExtractFilePath")})
    return win.select(F.col("_key").alias("Image_ID"), "subject", "path", "candidates")


def photo_lookup_audit(spark: SparkSession, base: str) -> DataFrame:
    """Index problems: blank subjects, images listed more than once, subjects unknown to bookings."""
    idx = read_table(spark, base, INDEX)
    books = read_table(spark, base, BOOKINGS)
    out = lookup_audit(idx, clean("Image_ID"), F.col("Index_ID"), books, clean("MNI_No"))
    return out.select("kind", F.col("k").alias("Image_ID"), "n")


def relative_paths(files: DataFrame, folder: str) -> DataFrame:
    """Add ``rel_path``: a ``binaryFile`` row's path relative to ``folder``."""
    prefix = folder.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(prefix.split(":", 1)[-1].lstrip("/")), "")
    return files.withColumn("rel_path", rel)


def attach_photo_files(index: DataFrame, folder: str) -> DataFrame:
    """Index rows with the bytes of the file each names (``content``), null when the file is missing."""
    spark = index.sparkSession
    files = read_files(spark, folder, recursiveFileLookup="true")
    return attach_files(index, clean("ExtractFilePath"), relative_paths(files, folder))


def scan_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(xref, content) per image file in a folder, xref from the file name."""
    return read_images(spark, folder).select("xref", "content")


def subject_photos(index: DataFrame, folder: str, store: SnapshotStore, by_name: DataFrame | None = None) -> DataFrame:
    """Add photos to the stored subject set, through the index or by file name; one row per set written.

    Each image's first index row names its subject. Photo content is stored in
    its own set keyed by a content hash and linked to the subject, so subjects
    carry hashes, not bytes. Only subjects already in the store receive photos.
    Files are read once: both sets are built from a table of the photos, deleted at the end.
    """
    spark, run_dir = index.sparkSession, new_run_dir(index.sparkSession, "subject_photos")
    firsts = first_per_key(index, clean("Image_ID"), [F.col("Captured"), clean("Index_ID")],
                           {"subject": clean("Index_ID"), "ExtractFilePath": F.col("ExtractFilePath")}).drop("candidates")
    attached = attach_photo_files(firsts, folder).filter("content is not null and subject is not null")
    if by_name is not None:
        attached = attached.select("subject", "content").unionByName(by_name.select(F.col("xref").alias("subject"), "content"))
    hashed = attached.select("subject", F.sha2("content", 256).alias("photo_hash"), "content")
    subjects = store.current("subject")
    known = hashed.join(subjects.select(F.col("mni").alias("subject")).distinct(), "subject", "left_semi")
    known = written(known, run_dir)
    photo = EntitySet("photo", key={"photo_hash": F.col("photo_hash")}, props={"content": F.col("content")})
    subject = EntitySet("subject", key={"mni": F.col("subject")}, props={"photo_hashes": F.col("photo_hash")})
    store.publish({
        "photo": ("entity", build_entity_set([(known, [photo])]), ["photo_hash"]),
        "subject": ("entity", build_entity_set([(known, [subject])]), ["mni"]),
    })
    discard(spark, run_dir)
    return store.current("subject").select("mni", "photo_hashes")


# DuckDB statements over the same Parquet tables that state these jobs' results independently.
PHOTO_LOOKUP_FIRST_SQL = r"""
WITH r AS (SELECT nullif(regexp_replace(Image_ID, '^\s+|\s+$', '', 'g'), '') AS img,
                  nullif(regexp_replace(Index_ID, '^\s+|\s+$', '', 'g'), '') AS subject,
                  nullif(regexp_replace(ExtractFilePath, '^\s+|\s+$', '', 'g'), '') AS path, Captured
           FROM photo_index),
ranked AS (SELECT *, row_number() OVER (PARTITION BY img ORDER BY Captured ASC NULLS LAST, subject ASC NULLS LAST) AS rn,
                  count(*) OVER (PARTITION BY img) AS candidates FROM r)
SELECT img AS Image_ID, subject, path, candidates FROM ranked WHERE rn = 1
"""
