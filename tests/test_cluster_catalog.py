"""Tests for databases on a cluster that uses Spark's default local warehouse directory."""

import pytest
from stockyard.loading.rebuild import rebuild_and_report


def test_rebuild_does_not_require_warehouse_dir(spark, empty):
    assert rebuild_and_report(spark, empty).count() == 12
