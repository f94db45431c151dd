"""Tests for resolving paths without a URI scheme and for handling write failures."""

from __future__ import annotations

import errno
from types import SimpleNamespace

import pyarrow as pa
import pytest

from weekboard import scratch, storage
from weekboard.sinks import failures


@pytest.fixture
def remote_default(spark):
    """Temporarily set ``fs.defaultFS`` to a dummy HDFS URI that is never contacted."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.defaultFS", "hdfs://nn.example:8020/")
    yield "hdfs://nn.example:8020"
    hadoop_conf.set("fs.defaultFS", original_fs)


def test_paths_without_a_scheme_resolve_to_the_default_file_system(
    spark, remote_default, monkeypatch
):
    assert storage.to_absolute_location("/data/../out") == f"{remote_default}/out"
    assert (
        storage.to_absolute_location("out")
        == f"{remote_default}/user/{spark.sparkContext.sparkUser()}/out"
    )
    assert storage.to_absolute_location("file:/mnt/out") == "file:/mnt/out"
    created_dirs = []
    monkeypatch.setattr(storage, "make_folder", created_dirs.append)
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: "/scratch")
    monkeypatch.setattr(scratch, "atexit", SimpleNamespace(register=lambda _: None))
    assert scratch.new_scratch_location(spark, "stage").startswith(created_dirs[0])
    assert created_dirs[0].startswith(f"{remote_default}/scratch/weekboard-")


def test_object_store_write_is_a_single_upload_committed_only_on_success(monkeypatch):
    def interrupted_chunks():
        yield b"half"
        raise OSError("interrupted")

    uploads = {
        "bucket/whole": pa.BufferOutputStream(),
        "bucket/half": pa.BufferOutputStream(),
    }
    fake_fs = SimpleNamespace(open_output_stream=lambda path, **_: uploads[path])
    monkeypatch.setattr(storage, "_remote", lambda scheme, bucket: (fake_fs, bucket))
    assert (
        storage.write_file_atomically(
            "s3a://bucket/whole", [b"ab", b"c"], "s3a://bucket/staging", None
        )
        == 3
    )
    with pytest.raises(OSError, match="interrupted"):
        storage.write_file_atomically(
            "s3a://bucket/half", interrupted_chunks(), "s3a://bucket/staging", None
        )
    assert [upload.closed for upload in uploads.values()] == [True, False]


def test_transient_errors_are_retried_and_permanent_errors_are_not(monkeypatch):
    def make_flaky_writer(*error_codes: int):
        remaining_codes = list(error_codes)

        def write() -> dict:
            if remaining_codes:
                raise OSError(remaining_codes.pop(0), "trouble")
            return {"byte_count": 1}

        return write

    monkeypatch.setattr(failures, "_RETRY_PAUSES", (0, 0))
    assert failures.try_write(make_flaky_writer(errno.EIO, errno.ETIMEDOUT)) == {
        "byte_count": 1
    }
    assert (
        "trouble"
        in failures.try_write(make_flaky_writer(errno.EIO, errno.EACCES))["error"]
    )
    with pytest.raises(OSError, match="trouble"):
        failures.try_write(make_flaky_writer(*[errno.ENOSPC] * 3))
