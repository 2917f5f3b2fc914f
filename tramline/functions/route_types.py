"""Names of the basic GTFS route type codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Basic GTFS route types 0..7 and their mode names.
ROUTE_TYPE_NAMES = {
    0: "Tram",
    1: "Subway",
    2: "Rail",
    3: "Bus",
    4: "Ferry",
    5: "Cable car",
    6: "Gondola",
    7: "Funicular",
}

#: Labels used when plotting delays by route type; other codes read "Type <n>".
ROUTE_TYPE_PLOT_LABELS = {0: "Tram", 1: "Subway", 2: "Rail", 3: "Bus"}


def _literal_map(mapping: dict[int, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def route_type_name(route_type: Column | str, names: dict[int, str] | None = None) -> Column:
    """Mode name of a route type code; null for codes without a name and for null."""
    code = F.col(route_type) if isinstance(route_type, str) else route_type
    return F.try_element_at(_literal_map(names or ROUTE_TYPE_NAMES), code)


def route_type_plot_label(route_type: Column | str) -> Column:
    """'Tram', 'Subway', 'Rail', 'Bus' for 0..3, else 'Type <n>'."""
    code = F.col(route_type) if isinstance(route_type, str) else route_type
    return F.coalesce(F.try_element_at(_literal_map(ROUTE_TYPE_PLOT_LABELS), code),
                      F.concat(F.lit("Type "), code.cast("string")))
