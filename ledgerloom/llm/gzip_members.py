"""Read and write multi-member gzip files from Spark tasks, with random access by byte range.

Members are compressed independently, and any gzip tool can read the files. Spark's writers cannot
report offsets, so tasks access shared storage through Arrow file systems: HDFS, S3, GCS, Azure or
a shared mount.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyarrow.fs import FileSystem

# Compresses web pages nearly as well as the default level 6, in half the time.
COMPRESSION_LEVEL = 3
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_members(
    folder: str, suffix: str, members: Iterable[bytes]
) -> tuple[str, list[tuple[int, int]]]:
    """Write a new gzip file and return its name and the offset and length of each member.

    Data is written to a temporary file, which is renamed to its content digest once complete.
    A failed or duplicate task attempt therefore cannot corrupt a file reported by another attempt.
    """
    fs, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    digest = hashlib.sha1()
    ranges = []
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for member in members:
            compressed = zlib.compress(member, COMPRESSION_LEVEL, _GZIP_WBITS)
            ranges.append((stream.tell(), len(compressed)))
            stream.write(compressed)
            digest.update(compressed)
    name = digest.hexdigest() + suffix
    fs.move(temp_path, f"{path}/{name}")
    return name, ranges


def read_members(
    folder: str, ranges: Iterable[tuple[str, int, int]]
) -> Iterator[bytes]:
    """Yield the decompressed member for each ``(file name, offset, length)``.

    Consecutive ranges from the same file reuse one file handle.
    """
    fs, path = FileSystem.from_uri(folder)
    for name, file_ranges in groupby(ranges, itemgetter(0)):
        with fs.open_input_file(f"{path}/{name}") as file:
            for _, offset, length in file_ranges:
                yield zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)
