"""Honouring delete notices: a deleted post leaves the ingested posts and stays out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.sources.json_lines import classify_lines, deleted_id, ingest_post_lines
from placelens.sources.store import TableStore

DELETIONS = "deletions"


def count_deletions(lines: DataFrame) -> DataFrame:
    """``id``, ``notices`` and ``removed`` for every post that a delete notice names.

    ``removed`` is the number of lines that hold the post itself, before or
    after the notice.  An object that is a post is never a notice.
    """
    post = F.when(F.col("__is_post"), F.try_variant_get("__doc", "$[0].id", "bigint"))
    ids = classify_lines(lines).select(F.coalesce(post, deleted_id()).alias("id"), F.col("__is_post").alias("is_post"))
    return (ids.where("id is not null").groupBy("id")
            .agg(F.count_if(~F.col("is_post")).alias("notices"), F.count_if("is_post").alias("removed"))
            .where("notices > 0"))


def ingest_without_deleted(lines: DataFrame, store: TableStore, posts_table: str = "posts") -> DataFrame:
    """Store the posts of ``lines`` that no notice deletes; return all deletions known to the store.

    ``lines`` is everything there is: the posts table is written anew.  For a
    folder to which files are added, see ``placelens.streaming.post_archive``.

    Deletions are kept, so a post stays out when its lines are ingested again
    without the notice.  Versions of the posts table that were written before
    the notice came still hold the post until they are removed.
    """
    store.upsert(count_deletions(lines), DELETIONS, ["id"])
    deletions = store.read(DELETIONS)
    posts = ingest_post_lines(lines)
    kept = posts.join(deletions.select("id"), "id", "left_anti").select(*posts.columns)
    store.write(kept, posts_table, sort_by=["file", "line_no"])
    return deletions
