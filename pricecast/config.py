"""Feature configuration.

A FeatureConfig says which lags, lent auxiliary columns, rolling windows and
calendar terms a feature table carries. It is small driver-side metadata; the
columns it describes are built for all regions in one plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pricecast.schema import PRICE, COMBINED, level_column


@dataclass(frozen=True)
class FeatureConfig:
    lags: tuple[int, ...] = (4,)
    aux_regions: tuple[str, ...] = ("National",)
    aux_features: tuple[str, ...] = (level_column(PRICE, COMBINED),)
    aux_lags: tuple[int, ...] = (4,)
    rolling_window_sizes: tuple[int, ...] = (12,)
    rolling_source: str = field(default="")
    calendar: str = "cyclical"
    trend_index: bool = True
    legacy_rolling: bool = False
    horizon: int = 4

    def __post_init__(self):
        for k in (*self.lags, *self.aux_lags):
            if k < self.horizon:
                raise ValueError(f"lag {k} is shorter than the forecast horizon {self.horizon}")
        if self.calendar not in ("cyclical", "basic", "none"):
            raise ValueError(f"unknown calendar mode {self.calendar!r}")
        for n in self.rolling_window_sizes:
            if n < 1:
                raise ValueError(f"rolling window must be positive, got {n}")

    @property
    def rolling_column(self) -> str:
        """Column the rolling statistics read: the combined price at the smallest lag."""
        if self.rolling_source:
            return self.rolling_source
        return f"{level_column(PRICE, COMBINED)}_lag_{min(self.lags, default=self.horizon)}"


DEFAULT_CONFIG = FeatureConfig()


def config_from_row(row) -> FeatureConfig:
    """Build a FeatureConfig from a feature_configs row (a Row or dict)."""
    get = row.asDict() if hasattr(row, "asDict") else dict(row)
    lags = tuple(get.get("lags") or ())
    return FeatureConfig(
        lags=lags,
        aux_regions=tuple(get.get("aux_regions") or ()),
        aux_features=tuple(get.get("aux_features") or ()),
        aux_lags=tuple(get.get("aux_lags") or ()),
        rolling_window_sizes=tuple(get.get("rolling_window_sizes") or ()),
        calendar=get.get("calendar") or "basic",
        trend_index=bool(get.get("trend_index")),
    )
