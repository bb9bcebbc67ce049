"""Serve a full snapshot at a stable path for readers that are not version-aware."""

import uuid
from collections.abc import Callable

from orderlake.sources.location import Location

RETIRED_PREFIX = "_retired-"

_LABEL_PREFIX = "_serves-"


class ServedFolder:
    """A directory updated by writing a copy under ``staging_dir`` and swapping it in with two renames.

    Readers see the old copy, the new copy or, between the renames, no directory. File names are never shared
    between copies. Object stores rename file by file, so readers there may also see a partial copy.
    """

    def __init__(self, path: Location, staging_dir: Location):
        self.path = path
        self._workshop = staging_dir
        self._own_label: str | None = None

    def label(self) -> str | None:
        """Return the name of the currently served version, if any."""
        labels = (
            name.removeprefix(_LABEL_PREFIX)
            for name in self.path.names()
            if name.startswith(_LABEL_PREFIX)
        )
        return next(labels, None)

    def update(self, label: str, write: Callable[[Location], None]) -> None:
        """Stage a new copy with ``write`` and serve it, unless version ``label`` is already being served.

        The previous copy is moved to the staging directory, and deleted only if this instance created it.
        """
        previous_label = self.label()
        if previous_label == label:
            return
        if previous_label is None and self.path.exists():
            raise FileExistsError(
                f"{self.path.uri} holds files that were not served by this library."
            )
        token = uuid.uuid4().hex[:8]
        staged_path = self._workshop / f"_prepared-{token}"
        retired_path = self._workshop / f"{RETIRED_PREFIX}{token}"
        write(staged_path)
        (staged_path / f"{_LABEL_PREFIX}{label}").mark()
        if previous_label:
            self.path.move_to(retired_path)
        staged_path.move_to(self.path)
        if previous_label and previous_label == self._own_label:
            retired_path.remove()
        self._own_label = label
