"""File access from Python for paths that Spark lists (file:, hdfs:, s3a:,
gs: ...), through pyarrow's file systems."""

from __future__ import annotations


def filesystem_for(path: str):
    """(pyarrow file system, path inside it) for a path as Spark lists it.
    Spark does not escape its paths, so only the scheme and the host or bucket
    are read as a URI and names may hold any character. Hadoop's s3a:// and
    s3n:// schemes are read as s3://."""
    from pyarrow import fs

    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    host, _, inner = rest[2:].partition("/") if rest.startswith("//") else ("", "", rest.lstrip("/"))
    filesystem, top = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return filesystem, f"{top.rstrip('/')}/{inner}"


def open_input(path: str):
    """A seekable file; only the bytes read are fetched."""
    filesystem, inner = filesystem_for(path)
    return filesystem.open_input_file(inner)
