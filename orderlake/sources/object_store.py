"""S3-compatible storage for the lake, configured through environment variables.

=========================  ==========================================================
``ORDERLAKE_BUCKET``       a bucket name, ``bucket/prefix``, or a full URI
``AWS_ENDPOINT_URL``       the endpoint, for object stores other than Amazon S3
``AWS_REGION``             the object store's region
=========================  ==========================================================

Hadoop's S3A connector resolves credentials from ``AWS_ACCESS_KEY_ID`` and ``AWS_SECRET_ACCESS_KEY``
or an instance role, so this library never handles secrets.
"""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

BUCKET_ENV_VAR = "ORDERLAKE_BUCKET"


def configured_root(environment: Mapping[str, str] = os.environ) -> str | None:
    """Return the lake root URI in the configured bucket, or None if no bucket is set."""
    bucket = environment.get(BUCKET_ENV_VAR, "").rstrip("/")
    if not bucket:
        return None
    return bucket if "://" in bucket else f"s3a://{bucket}"


def get_s3a_settings(environment: Mapping[str, str] = os.environ) -> dict[str, str]:
    """Return the Hadoop S3A settings for the configured object store."""
    settings = {}
    if endpoint := environment.get("AWS_ENDPOINT_URL"):
        settings["fs.s3a.endpoint"] = endpoint
        settings["fs.s3a.path.style.access"] = "true"
    if region := environment.get("AWS_REGION"):
        settings["fs.s3a.endpoint.region"] = region
    return settings


def configure_object_store(spark: SparkSession) -> None:
    """Apply ``get_s3a_settings`` to a session. Call this before the session first accesses the bucket."""
    for key, value in get_s3a_settings().items():
        spark._jsc.hadoopConfiguration().set(key, value)
