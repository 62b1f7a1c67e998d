"""Parameters of a national work-plan run.

Every report function takes a :class:`WorkPlan`.  The defaults describe the
French plan for reference years 2018-2020; a different member state, period or
code list is a different ``WorkPlan``, not a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Species names as the RFMOs publish them, and the name the stock template
# uses for the same stock.  ``None`` in the first position means "both RFMOs".
# "falciformes" is the template's own spelling and must stay as it is.
DEFAULT_SPECIES_ALIASES: tuple[tuple[str | None, str, str], ...] = (
    (None, "Makaira nigricans", "Makaira nigricans (or mazara)"),
    (None, "Carcharhinidae", "Carcharhinus spp."),
    ("IOTC", "Carcharhinus falciformis", "Carcharhinus falciformes"),
    ("ICCAT", "Mobulidae", "Mobula spp."),
)

# Ocean code of the observer and logbook databases -> RFMO.
DEFAULT_OCEAN_RFMO: tuple[tuple[int, str], ...] = ((1, "ICCAT"), (2, "IOTC"))

# Harbours whose ocean is not recorded, and the RFMO their trips report to.
DEFAULT_HARBOUR_RFMO: tuple[tuple[str, str], ...] = (
    ("POBRA DO CARAMINAL", "ICCAT"),
    ("RIBEIRA", "ICCAT"),
    ("DUBAI", "IOTC"),
)

# National fleet label prefix in each RFMO's catch statistics.
DEFAULT_NATIONAL_FLEETS: tuple[tuple[str, str], ...] = (
    ("ICCAT", "EU.FRA"),
    ("IOTC", "EU.FRANCE"),
)

# Simple vessel type code of the logbook database -> Table 2.5 label.
DEFAULT_VESSEL_TYPE_LABELS: tuple[tuple[int, str], ...] = ((1, "PS"), (2, "BB"))

# Biological variables reported in Table 2.2, besides Length.
DEFAULT_VARIABLES: tuple[str, ...] = ("Age", "Fecundity", "Maturity", "Sex", "Weight")

# Sex labels that count as a sexed individual.
DEFAULT_SEXED: tuple[str, ...] = ("Male", "Female", "Juvenile")

# Vessel length classes of the EU fleet register, as (upper bound in m, label);
# the last label takes everything else, null lengths included.
DEFAULT_LENGTH_CLASSES: tuple[tuple[float, str], ...] = (
    (10.0, "VL0810"),
    (12.0, "VL1012"),
    (18.0, "VL1218"),
)
DEFAULT_TOP_LENGTH_CLASS = "VL1824"


@dataclass(frozen=True)
class WorkPlan:
    """Everything a report run needs besides its input tables."""

    ms: str = "FRA"
    reference_years: tuple[int, ...] = (2018, 2019, 2020)
    countries: tuple[int, ...] = (1, 41)
    implementation_years: tuple[int, ...] = (2022, 2023, 2024)
    rfmos: tuple[str, ...] = ("ICCAT", "IOTC")
    eu_fleet_prefix: str = "EU."
    national_fleets: tuple[tuple[str, str], ...] = DEFAULT_NATIONAL_FLEETS
    species_aliases: tuple[tuple[str | None, str, str], ...] = DEFAULT_SPECIES_ALIASES
    ocean_rfmo: tuple[tuple[int, str], ...] = DEFAULT_OCEAN_RFMO
    harbour_rfmo: tuple[tuple[str, str], ...] = DEFAULT_HARBOUR_RFMO
    vessel_type_labels: tuple[tuple[int, str], ...] = DEFAULT_VESSEL_TYPE_LABELS
    variables: tuple[str, ...] = DEFAULT_VARIABLES
    sexed: tuple[str, ...] = DEFAULT_SEXED
    length_classes: tuple[tuple[float, str], ...] = DEFAULT_LENGTH_CLASSES
    top_length_class: str = DEFAULT_TOP_LENGTH_CLASS
    region: str = "Other regions"
    area: str = "All areas"
    error_label: str = "error"
    missing_text: str = "None"
    data_source: str = "RFMO statistics"
    observation_type: str = "SciObsAtSea"
    scheme_type: str = "Commercial fishing trip"
    min_coverage_years: int = 3
    major_landings_tonnes: float = 200.0
    # Standalone fleet queries use their own fixed windows.
    vessel_list_years: tuple[int, ...] = (2018, 2019, 2020, 2021)
    purse_seiner_type: int = 1
    observed_years: tuple[int, ...] = (2017, 2018, 2019)
    observed_seine_types: tuple[str, ...] = ("4", "5", "6")
    observed_seine_program: str = "5"
    observed_longline_types: tuple[str, ...] = ("7", "13")
    active_status: int = 1
    # Options for the documented departures from the original reports.
    seine_weight_basis: str = "group"  # "group" or "measured"
    longline_require_size: bool = False
    alias_samples: bool = False
    target_years: tuple[int, ...] | None = None
    # Leave missing tonnages and counts out of sums and means instead of
    # letting one of them blank the whole figure.
    skip_nulls: bool = False
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def period_label(self) -> str:
        return f"{min(self.reference_years)}-{max(self.reference_years)}"

    @property
    def implementation_label(self) -> str:
        return f"{min(self.implementation_years)}-{max(self.implementation_years)}"

    @property
    def n_years(self) -> int:
        return len(self.reference_years)

    @property
    def seine_target_years(self) -> tuple[int, ...]:
        return self.target_years or self.reference_years


DEFAULT_PLAN = WorkPlan()
