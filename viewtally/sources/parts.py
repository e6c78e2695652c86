"""A directory of versioned parts, where a new part can replace earlier ones with a single rename."""

from collections.abc import Sequence

from viewtally.sources.files import Folder

_PREFIX = "part="
# Spark ignores directories whose names start with a dot.
_HIDDEN_PREFIX = ".superseded-"


class PartStore:
    """A store of parts, each named after its version range and superseding earlier parts within that range.

    Only parts written by this instance are ever deleted. Parts from earlier runs are hidden instead.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._written: dict[str, Folder] = {}

    def live(self) -> list[Folder]:
        """Return the parts that have not been superseded, oldest first."""
        live_parts = []
        for part in reversed(self._named(_PREFIX)):
            if (
                not live_parts
                or _parse_version_range(part)[1]
                < _parse_version_range(live_parts[-1])[0]
            ):
                live_parts.append(part)
        return live_parts[::-1]

    def superseded(self) -> list[Folder]:
        """Return the superseded parts that are still on disk, including hidden ones."""
        live_names = {part.name for part in self.live()}
        return [
            part for part in self._named(_PREFIX) if part.name not in live_names
        ] + self._named(_HIDDEN_PREFIX)

    def add(self, staged: Folder, replaced_parts: Sequence[Folder] = ()) -> None:
        """Commit `staged` as the next part, superseding `replaced_parts`, which must be the newest live parts."""
        live_parts = self.live()
        last_version = _parse_version_range(live_parts[-1])[1] + 1 if live_parts else 0
        first_version = (
            _parse_version_range(replaced_parts[0])[0]
            if replaced_parts
            else last_version
        )
        part = self._folder.child(
            f"{_PREFIX}{last_version:012d}-from-{first_version:012d}"
        )
        staged.move_to(part)
        self._written[part.name] = part

    def retire(self) -> None:
        """Delete or hide superseded parts so that all readers skip them, including plain Parquet readers."""
        for part in self.superseded():
            if part.name in self._written:
                self._written.pop(part.name).remove_if_created()
            elif part.name.startswith(_PREFIX):
                part.move_to(
                    self._folder.child(_HIDDEN_PREFIX + part.name.removeprefix(_PREFIX))
                )

    def worth_merging(self, max_parts: int) -> list[Folder]:
        """Select the parts to compact when there are more than `max_parts` live parts.

        Returns the oldest part that is no larger than all newer parts combined, plus those newer parts,
        or else the two newest. This defers rewriting a large part until as much new data has accumulated.
        """
        live_parts = self.live()
        if len(live_parts) <= max_parts:
            return []
        sizes = [part.size() for part in live_parts]
        return live_parts[
            next(
                (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
                -2,
            ) :
        ]

    def _named(self, prefix: str) -> list[Folder]:
        return [
            self._folder.child(name)
            for name in self._folder.names()
            if name.startswith(prefix)
        ]


def _parse_version_range(part: Folder) -> tuple[int, int]:
    last_version, first_version = part.name.removeprefix(_PREFIX).split("-from-")
    return int(first_version), int(last_version)
