"""Rule configuration and presets for validation runs."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import Self

from linkaudit.errors import InputError, require_known
from linkaudit.functions.decisions import AUTO
from linkaudit.functions.marc import RECORD_SETS
from linkaudit.functions.similarity import DISTANCE_LIMIT
from linkaudit.operators.records import BODY_KINDS, LOCAL_KINDS

RULE_FLAGS = {
    "records": "compare the full local and registry records, not just the two headings",
    "persons": "the links are between persons, whose headings may hold life dates",
    "dates": "compare life dates; needs `persons`",
    "professions": "compare professions; needs `records`",
    "similarity": "compare names, titles and headings by edit distance",
    "places": "compare the places of meetings; needs `records`",
    "numbers": "compare the numbers of meetings; needs `records`",
    "years": "compare the years of meetings; needs `records`",
    "author_title": "check saved lookups of targets without a record for author-title records",
}


@dataclass(frozen=True)
class Rules:
    """Scope and rule configuration for a validation run.

    Attributes:
        switches: The enabled flags from `RULE_FLAGS`.
        record_sets: The registry sets to load. If both are loaded, links from corporate bodies
            and meetings are validated as bodies and all others as persons.
        local_kinds: The kinds of local records to load.
        decisions: The decision labels in scope.
        limit: The maximum distance at which two terms are considered a match.
    """

    switches: Collection[str] = tuple(RULE_FLAGS)
    record_sets: Sequence[str] = tuple(RECORD_SETS)
    local_kinds: Sequence[str] = LOCAL_KINDS
    decisions: Sequence[str] = (AUTO,)
    limit: float = DISTANCE_LIMIT

    def __post_init__(self):
        require_known("switches", self.switches, RULE_FLAGS)
        require_known("record sets", self.record_sets, RECORD_SETS)
        require_known("kinds of local record", self.local_kinds, LOCAL_KINDS)
        if not self.record_sets:
            raise InputError("choose at least one record set")
        if isinstance(self.decisions, str) or self.limit < 0:
            raise InputError(
                "decisions must be a list of labels, and the limit at least 0"
            )

    def has(self, *flags: str) -> bool:
        return all(flag in self.switches for flag in flags)

    def loads(self, record_set: str) -> bool:
        return self.has("records") and record_set in self.record_sets

    def without(self, flag: str) -> Self:
        return replace(
            self, switches=tuple(name for name in self.switches if name != flag)
        )


ALL_RULES = Rules()
RECORD_RULES = ALL_RULES.without("author_title")
BODY_RULES = Rules(
    switches=("records", "similarity", "places", "numbers", "years"),
    record_sets=("body",),
    local_kinds=BODY_KINDS,
)
PERSON_RULES = Rules(
    switches=(
        "records",
        "persons",
        "dates",
        "professions",
        "similarity",
        "author_title",
    ),
    record_sets=("person",),
    local_kinds=("person",),
)
HEADING_RULES = Rules(
    switches=("persons", "dates", "similarity"), record_sets=("person",)
)
