"""Access to buckets in an S3-compatible object store."""

from dataclasses import dataclass, field
from urllib.parse import urlsplit

from rimeway.sources.paths import join_path


@dataclass(frozen=True)
class Credentials:
    """An access key pair, excluded from ``repr`` to keep it out of logs and error messages."""

    access_key: str = field(repr=False)
    secret_key: str = field(repr=False)


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for a single bucket.

    ``address`` is the ``https://`` or ``http://`` endpoint of an S3-compatible store. Any other
    address is treated as a directory that emulates the store, with the bucket as a subdirectory.
    If ``credentials`` is omitted, Hadoop's default credential provider chain is used.
    """

    address: str
    bucket: str
    credentials: Credentials | None = None

    def __post_init__(self) -> None:
        if self.is_remote and "@" in urlsplit(self.address).netloc:
            raise ValueError("pass keys as credentials, not inside the store address")

    @property
    def is_remote(self) -> bool:
        """Whether the address is an HTTP(S) endpoint rather than a directory."""
        return self._scheme in ("http", "https")

    def uri(self, object_name: str) -> str:
        """Return the URI Spark uses to read an object, prefix or glob."""
        if self.is_remote:
            return join_path(f"s3a://{self.bucket}", object_name)
        return join_path(self.address, self.bucket, object_name)

    def reader_options(self) -> dict[str, str]:
        """Return per-read S3A options. They are never set in the session configuration."""
        if not self.is_remote:
            return {}
        options = {
            "fs.s3a.endpoint": self.address,
            "fs.s3a.connection.ssl.enabled": str(self._scheme == "https").lower(),
            "fs.s3a.path.style.access": "true",
            # A cached client would reuse the endpoint and credentials of an earlier read.
            "fs.s3a.impl.disable.cache": "true",
        }
        if self.credentials is not None:
            options["fs.s3a.access.key"] = self.credentials.access_key
            options["fs.s3a.secret.key"] = self.credentials.secret_key
        return options

    @property
    def _scheme(self) -> str:
        return urlsplit(self.address).scheme
