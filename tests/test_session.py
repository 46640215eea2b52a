"""Where jobs write: the warehouse setting, else a fixed folder below Spark's warehouse."""

from __future__ import annotations

from ludex.plans.common import store_warehouse
from ludex.session import WAREHOUSE_CONF, warehouse_dir


def test_warehouse_follows_the_setting_then_the_spark_warehouse(spark):
    assert warehouse_dir(spark) == spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ludex"
    spark.conf.set(WAREHOUSE_CONF, "/shared/store-output/")
    try:
        assert warehouse_dir(spark) == "/shared/store-output"
        assert store_warehouse(spark, "/a/store").startswith("/shared/store-output/store-")
        assert store_warehouse(spark, "/a/store") == store_warehouse(spark, "/a/store/")
        assert store_warehouse(spark, "/a/store") != store_warehouse(spark, "/b/store")
    finally:
        spark.conf.unset(WAREHOUSE_CONF)
