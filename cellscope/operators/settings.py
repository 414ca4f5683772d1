"""An operator's own codes and limits for the subscriber profile.

Every value that the profile takes from a code book or a target is here, with
the built-in one as its default, so ``ProfileSettings()`` gives the standard
profile.  ``settings_from_json`` reads them from text, as the nightly batch does.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields

from cellscope.operators.categories import CATEGORIES
from cellscope.operators.radio import GOOD_RSRP, POOR_RSRP
from cellscope.operators.signalling import HOSPITAL


@dataclass(frozen=True)
class ProfileSettings:
    """Codes and limits of the profile; a setting left out keeps its built-in value.

    ``pay_apps`` and ``im_apps`` are the application types of payment and of
    instant messaging.  A page load is large from ``large_bytes`` downloaded
    bytes, and slow below ``slow_rate`` bytes per second.  ``categories`` maps a
    category to its application types and their subtypes (None: all); a category
    left out keeps its own, and what a category lists doesn't count as other.
    Numbers with less revenue than ``spend_threshold`` are in the first spend tier.
    Samples are fair and good from the two ``signal_bands`` (dBm).
    ``scenario`` marks the cells whose listings weigh drops.
    """

    pay_apps: tuple[int, ...] = (9,)
    im_apps: tuple[int, ...] = (1,)
    large_bytes: int = 200_000
    slow_rate: float = 500_000
    categories: Mapping[str, Mapping[int, tuple[int, ...] | None]] = field(default_factory=dict)
    spend_threshold: float = 50
    signal_bands: tuple[float, float] = (POOR_RSRP, GOOD_RSRP)
    scenario: str = HOSPITAL

    def __post_init__(self) -> None:
        unknown = set(self.categories) - set(CATEGORIES)
        if unknown:
            raise ValueError(f"unknown categories {sorted(unknown)}")
        if self.signal_bands[0] > self.signal_bands[1]:
            raise ValueError("signal_bands must ascend")

    def category_book(self) -> dict[str, Mapping[int, tuple[int, ...] | None]]:
        return CATEGORIES | dict(self.categories)


def settings_from_json(text: str) -> ProfileSettings:
    """Settings from a JSON object whose keys are the names of the settings."""
    given = json.loads(text)
    unknown = set(given) - {f.name for f in fields(ProfileSettings)}
    if unknown:
        raise ValueError(f"unknown settings {sorted(unknown)}")
    if "categories" in given:  # JSON has text keys and lists
        given["categories"] = {
            name: {int(t): None if codes is None else tuple(codes) for t, codes in types.items()}
            for name, types in given["categories"].items()}
    return ProfileSettings(**{name: tuple(v) if isinstance(v, list) else v for name, v in given.items()})
