"""Lake directory layout: each table is stored at `<lake>/<layer>/<table>/data`, next to its flow's state."""

from __future__ import annotations

from tellerlake.plans.feeds import Feed
from tellerlake.sources.location import Location


def bronze_folder(lake_root: Location, dataset: str) -> Location:
    return lake_root / "bronze" / f"raw_{dataset}"


def silver_folder(lake_root: Location, feed: Feed) -> Location:
    return lake_root / "silver" / feed.silver_name


def gold_folder(lake_root: Location, mart: str) -> Location:
    return lake_root / "gold" / mart


def subtotals_folder(lake_root: Location) -> Location:
    return lake_root / "subtotals"
