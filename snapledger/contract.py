"""Data contract for an extract: ordered columns, their types, and the key columns."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from snapledger.field_types import FieldType, Rules, resolve_field_type

# Reject file format. Downstream consumers match on these exact strings.
REJECT_MARKER = ",error,"
REASON_SEPARATOR = "|"
FIELD_COUNT_REASON = "NO_COLUMN-column count doesnt match"
TYPE_REASON = "{name}-{label} DataTypeError"
DELIMITER_REASON = "{name}-{label} DelimiterError"

# Columns that operators read or return alongside a contract's typed columns. Internal temporary
# columns are prefixed with an underscore.
RESERVED_NAMES = frozenset(
    "line line_id fields reasons extract_date old new op valid_from valid_to version_id version_no "
    "change_id effective_at origin origin_id mended reopened n_versions since until n_dates "
    "changed correction".split()
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Field:
    """A column in a contract. `position` is zero-based."""

    position: int
    name: str
    declared: str
    type: FieldType
    is_key: bool

    def reason(self, template: str = TYPE_REASON) -> str:
        """Format the reject reason for a validation failure in this field."""
        return template.format(name=self.name, label=self.type.label)


@dataclass(frozen=True)
class Contract:
    """Ordered (name, declared type) pairs, key column names, and validation rules."""

    columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...] = ()
    rules: Rules = Rules()

    def __post_init__(self) -> None:
        if not self.columns:
            raise ValueError("a contract needs at least one column")
        if len(set(self.names)) != len(self.names):
            raise ValueError(f"column names repeat in {self.names}")
        if unknown_keys := [key for key in self.keys if key not in self.names]:
            raise ValueError(f"key columns {unknown_keys} are not among {self.names}")
        for _, declared in self.columns:
            resolve_field_type(declared, self.rules)

    @classmethod
    def of(
        cls,
        columns: Mapping[str, str],
        keys: Iterable[str] = (),
        rules: Rules = Rules(),
    ) -> Contract:
        """Create a contract from an ordered mapping of column name to declared type."""
        return cls(tuple(columns.items()), tuple(keys), rules)

    @classmethod
    def from_text(
        cls, text: str, keys: Iterable[str] = (), rules: Rules = Rules()
    ) -> Contract:
        """Parse a contract from `name=type` lines, skipping blank lines and `#` comments."""
        columns = []
        for line in map(str.strip, text.splitlines()):
            if not line or line.startswith("#"):
                continue
            name, _, declared = map(str.strip, line.partition("="))
            if not name or not declared:
                raise ValueError(f"expected name=type, found {line!r}")
            if declared != "string" and resolve_field_type(declared, rules).is_text:
                _log.warning(
                    "%s has the unknown type %s and will not be checked", name, declared
                )
            columns.append((name, declared))
        return cls(tuple(columns), tuple(keys), rules)

    def with_rules(self, **overrides: int | bool) -> Contract:
        """Return a copy of the contract with the given `Rules` settings overridden."""
        return replace(self, rules=replace(self.rules, **overrides))

    def require_free_names(self) -> None:
        """Raise `ValueError` if any name is reserved or otherwise invalid for a typed column."""
        for name in self.names:
            if name.lower() in RESERVED_NAMES or not re.fullmatch(r"[^\W_]\w*", name):
                raise ValueError(f"{name!r} cannot name a typed column")

    @property
    def fields(self) -> list[Field]:
        return [
            Field(
                position,
                name,
                declared,
                resolve_field_type(declared, self.rules),
                name in self.keys,
            )
            for position, (name, declared) in enumerate(self.columns)
        ]

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def value_names(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.names if name not in self.keys]

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def schema(self) -> str:
        """The Spark schema of typed rows, as a DDL string."""
        return ", ".join(
            f"`{field.name}` {field.type.spark_type}" for field in self.fields
        )

    def __getitem__(self, name: str) -> Field:
        return self.fields[self.names.index(name)]
