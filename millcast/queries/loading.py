"""Ingestion queries: landing, cleaning, incremental order loads and dimensions."""

from pyspark.sql import DataFrame, SparkSession

from millcast.jobs import loading, report
from millcast.operators.audits import audit_order_lines
from millcast.reports.star import Star
from millcast.workspace import Workspace


def ingest_sources(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Copy the source tables to the landing tier and return row and column counts per table."""
    return loading.ingest(Workspace(spark, source_dir, **options))


def bronze_tables(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Write the bronze tables without duplicate or all-null rows and return before and after row counts per table."""
    return loading.build_bronze(Workspace(spark, source_dir, **options))


def order_audit(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return order line counts and tons by plant and outcome: valid, incomplete, date out of range or unknown SKU."""
    ws = Workspace(spark, source_dir, **options)
    return audit_order_lines(
        ws.table("demand_orders"), ws.table("master_sku"), ws.settings.calendar
    )


def conform_incoming_orders(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return the incoming batch of order lines with dates and tons parsed and product groups joined."""
    return loading.receive_delivery(Workspace(spark, source_dir, **options))


def upsert_orders_by_date(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Upsert the incoming batch, overwriting matching dates and appending new ones, and return all stored orders."""
    return loading.merge_delivery(Workspace(spark, source_dir, **options))


def publish_dimensions(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the SKU and plant dimensions and return one row per dimension member."""
    return Star(
        {}, report.publish_dimensions(Workspace(spark, source_dir, **options))
    ).members()
