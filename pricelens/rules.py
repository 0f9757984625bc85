"""Catalogue filter rules: term lists from the rules table plus thresholds."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# The rules table is a fixed configuration table of a few dozen rows; it is
# collected once to build literal patterns that Spark compiles a single time.

LIST_NAMES = ("start_terms", "bounded_terms", "unbounded_terms", "api_substrings",
              "url_sections", "listing_junk", "name_phone", "name_computing",
              "name_appliance", "url_computing", "url_phone", "url_appliance")


@dataclass(frozen=True)
class CatalogRules:
    """Term lists and thresholds of the catalogue filter."""

    lists: dict[str, tuple[str, ...]]
    # Stored categories the catalogue keeps as they are.
    whitelist: tuple[str, ...] = ("Informatique", "Telephones & Smartphones", "Electromenager")
    # Name words that let a row in regardless of its stored category.
    rescue_words: tuple[str, ...] = ("tv", "tablet", "ipad")
    # Global price band, both bounds exclusive.
    price_low: float = 100.0
    price_high: float = 150000.0
    # Classified-ad retailer and its own inclusive band.
    band_source: str = "bazar.example"
    band_low: float = 250.0
    band_high: float = 50000.0
    # Names must be shorter than this many characters.
    max_name_length: int = 300
    extra: dict = field(default_factory=dict)

    def terms(self, name: str) -> tuple[str, ...]:
        return self.lists.get(name, ())


def load_rules(rules_df: DataFrame, **overrides) -> CatalogRules:
    """Collect the (bounded, fixed) rules table into ordered term lists."""
    rows = rules_df.select("list_name", "term", "position").collect()
    grouped: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        if r.list_name is None or r.term is None:
            continue
        grouped.setdefault(r.list_name, []).append((r.position if r.position is not None else 0, r.term))
    lists = {k: tuple(t for _, t in sorted(set(v))) for k, v in grouped.items()}
    return CatalogRules(lists=lists, **overrides)
