"""Site content migration and serving as Spark DataFrame jobs.

The package moves a content-management site's tables (users, categories, articles, menus, tags,
blog entries, forum posts) into a destination website's datasets and serves the result by
language.  Every job is a function of DataFrames that Spark plans and distributes; the
``plans`` modules wire them to tables read from a folder of Parquet files.
"""

from sitewright.config import ArticleRule, Language, MigrationConfig

__all__ = ["ArticleRule", "Language", "MigrationConfig"]
