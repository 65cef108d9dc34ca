"""Property sales queries that run directly on a directory with the raw ``property_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from tierlake.plans.lineage import materialize
from tierlake.property_sales import job, prices
from tierlake.sources.layers import Lake
