"""Stored results in immutable versions, so that readers never see a half-written one.

A version is a folder that is written once. It counts from the moment its record, one small
file with the next number, is created; a job that stops before leaves the earlier version in
place. The record also says from what the version was made, so other jobs can use it again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

#: Versions that stay readable beside the newest, for jobs that still read them.
KEPT_BEFORE = 1

Made = dict[str, object]


class Results:
    """The named results below one folder.

    ``made`` tells what a version was made from, such as the state of each input. Versions that
    newer ones replace are deleted if this process wrote them; ``replaced`` lists all others.
    """

    _own: set[str] = set()

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, path: str):
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target, target.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _records(self, name: str) -> Iterator[tuple[int, dict]]:
        """(number, record) of all complete versions, newest first, read one by one."""
        folder, system = self._path(f"{self.root}/{name}/records")
        if not system.exists(folder):
            return
        files = {status.getPath().getName(): status.getPath() for status in system.listStatus(folder)}
        for number in sorted(filter(str.isdigit, files), key=int, reverse=True):
            reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(system.open(files[number]), "UTF-8"))
            text = reader.readLine() or ""
            reader.close()
            if text.endswith("}"):  # else its writer stopped
                record = json.loads(text)
                yield int(number), record | {"folder": f"{self.root}/{name}/{record['version']}"}

    def current(self, name: str) -> tuple[str, Made] | None:
        """(folder, made) of the newest version, or None."""
        record = next(self._records(name), None)
        return (record[1]["folder"], record[1]["made"]) if record else None

    def newest(self, name: str) -> tuple[int, Made]:
        """(number, made) of the newest version; (0, {}) if there is none."""
        record = next(self._records(name), None)
        return (record[0], record[1]["made"]) if record else (0, {})

    def follow(self, name: str, number: int, made: Made) -> None:
        """Record a version without a folder of its own as the one after ``number``.

        Fails if another job has followed ``number`` first, as its changes would be lost.
        """
        at = number + 1
        while not self._record(f"{self.root}/{name}/records/{at:09}", json.dumps({"version": "", "made": made})):
            if self.newest(name)[0] != number:
                raise RuntimeError(f"another job has changed {self.root}/{name} since it was read; run this one again")
            at += 1  # the record of a job that stopped while writing it

    def publish(self, name: str, made: Made, write: Callable[[str], object]) -> str:
        """Have ``write(folder)`` fill a new folder, then make it the newest version; returns the folder."""
        version = uuid.uuid4().hex
        folder = f"{self.root}/{name}/{version}"
        self._own.add(folder)
        write(folder)
        number = max((n for n, _ in self._records(name)), default=0) + 1
        while not self._record(f"{self.root}/{name}/records/{number:09}", json.dumps({"version": version, "made": made})):
            number += 1
        for _, record in islice(self._records(name), KEPT_BEFORE + 1, None):
            if record["folder"] in self._own:
                target, system = self._path(record["folder"])
                system.delete(target, True)
                self._own.remove(record["folder"])
        return folder

    def _record(self, path: str, text: str) -> bool:
        """Create a file; False if another job has taken its name."""
        target, system = self._path(path)
        try:
            stream = system.create(target, False)
        except Py4JJavaError:
            if system.exists(target):
                return False
            raise
        stream.write(bytearray(text.encode()))
        stream.close()
        return True

    def get(self, name: str, made: Made, write: Callable[[str], object]) -> str:
        """The newest version's folder if it was made from the same, else a new one."""
        now = self.current(name)
        return now[0] if now and now[1] == made else self.publish(name, made, write)

    def table(self, name: str, made: Made, build: Callable[[], DataFrame]) -> DataFrame:
        """A result that is one table, built only if it is not stored yet."""
        return self.spark.read.parquet(self.get(name, made, lambda folder: build().write.parquet(folder)))

    def replaced(self, name: str) -> list[str]:
        """Folders of older versions that no longer count and can be deleted."""
        older = [record["folder"] for _, record in islice(self._records(name), KEPT_BEFORE + 1, None)]
        return [folder for folder in older if self._path(folder)[1].exists(self._path(folder)[0])]
