"""Atomic publishing of a job's outputs.

Each run writes to a new numbered folder and then adds a commit marker. Readers use the latest
folder with a marker, so a partial run is never visible and a rerun replaces all outputs at once.
No rename is needed, which keeps this safe on object stores.
"""

import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from rosterlint.sources.filesystem import glob, qualify_path, resolve_hadoop_path

_PUBLISHED_MARKER = "_PUBLISHED"
_RELEASE_DIR_PATTERN = re.compile(r"/release-(\d+)$")


class Releases:
    """Versioned outputs of one job under `folder`. Assumes a single writer at a time.

    Releases from earlier runs are left to the owner's retention policy. Streaming jobs pass `keep`
    to delete this instance's own releases, except for the latest `keep` and their dependencies.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int | None = None):
        self._spark = spark
        self._folder = qualify_path(spark, folder)
        self._made_here: set[str] = set()
        self._recently_needed: deque[set[str]] = deque(maxlen=keep)

    def latest(self) -> str | None:
        """Return the path of the latest published release, or None if there is none."""
        number = self._highest_number(f"/{_PUBLISHED_MARKER}")
        return self._path(number) if number else None

    def current(self) -> str:
        """Like `latest`, but raise `FileNotFoundError` if nothing has been published."""
        release = self.latest()
        if release is None:
            raise FileNotFoundError(f"Nothing has been published in {self._folder}.")
        return release

    @contextmanager
    def publish(
        self, get_dependencies: Callable[[], Iterable[str]] = tuple
    ) -> Iterator[str]:
        """Yield an empty folder that becomes the current release if the block succeeds.

        `get_dependencies` is called after the commit to list the earlier releases still referenced.
        """
        release = self._path(self._highest_number() + 1)
        file_system, marker = resolve_hadoop_path(
            self._spark, f"{release}/{_PUBLISHED_MARKER}"
        )
        file_system.mkdirs(marker.getParent())
        yield release
        file_system.create(marker, False).close()
        self._made_here.add(release)
        self._recently_needed.append({release, *get_dependencies()})
        for expired in self._made_here.difference(*self._recently_needed):
            file_system.delete(resolve_hadoop_path(self._spark, expired)[1], True)
            self._made_here.remove(expired)

    def _path(self, number: int) -> str:
        return f"{self._folder}/release-{number:06d}"

    def _highest_number(self, suffix: str = "") -> int:
        paths = glob(self._spark, f"{self._folder}/release-*{suffix}")
        matches = (
            _RELEASE_DIR_PATTERN.search(path.removesuffix(suffix)) for path in paths
        )
        return max((int(match[1]) for match in matches if match), default=0)
