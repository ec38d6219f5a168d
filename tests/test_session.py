"""Shared folders and per-run namespaces."""

from __future__ import annotations

from riverbank.session import fresh_namespace, run_dir, shared_dir


def test_run_folders_live_under_the_checkpoint_dir(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == base.rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(base) and second.startswith(base)


def test_namespaces_are_new_for_every_run(spark):
    a, b = fresh_namespace(spark, "n"), fresh_namespace(spark, "n")
    assert a != b
    names = {r[0] for r in spark.sql("SHOW NAMESPACES").collect()}
    assert {a, b} <= names
