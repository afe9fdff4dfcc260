"""Persistent Spark catalog views that track a table's latest version."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tallyhouse.sources.files import Folder

# Holds an empty marker directory per view under the table path, so that every writer can discover the views.
_DEPENDENT_VIEWS_DIR = "views"


def create_or_alter_view(spark: SparkSession, view_name: str, query: str) -> None:
    """Create or alter a persistent view. Unlike REPLACE, ALTER never leaves the view temporarily missing."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view_name) else 'CREATE'} VIEW {view_name} AS {query}"
    )


def register_dependent_view(
    spark: SparkSession,
    table_folder: Folder,
    view_name: str,
    build_query: Callable[[], str],
) -> None:
    """Define a view from ``build_query`` and register it to be refreshed on every table commit."""
    table_folder.create_subfolder(f"{_DEPENDENT_VIEWS_DIR}/{view_name}")
    create_or_alter_view(spark, view_name, build_query())


def refresh_dependent_views(
    spark: SparkSession, table_folder: Folder, build_query: Callable[[], str]
) -> None:
    """Redefine a table's registered views from ``build_query``, skipping dropped views and those in other catalogs."""
    for view_name in table_folder.subfolders(_DEPENDENT_VIEWS_DIR):
        if spark.catalog.tableExists(view_name):
            create_or_alter_view(spark, view_name, build_query())
