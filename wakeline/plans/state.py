"""Paths for job state and audit logs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class StatePaths:
    """Subdirectories of the state root. All except ``url_lists`` are append-only Parquet."""

    root: str

    @property
    def url_lists(self) -> str:
        """Directory with one text file of URLs per feed."""
        return f"{self.root}/url_lists"

    @property
    def requests(self) -> str:
        """Log of all requests, successful or failed."""
        return f"{self.root}/requests"

    @property
    def receipts(self) -> str:
        """Log of each workbook version processed by batch conversion, with its ``verdict``."""
        return f"{self.root}/receipts"

    @property
    def rejects(self) -> str:
        """Log of workbooks that could not be converted, with the reason."""
        return f"{self.root}/rejects"

    @property
    def strays(self) -> str:
        """Log of bronze files whose name contains no snapshot key."""
        return f"{self.root}/strays"

    @property
    def waterlines(self) -> str:
        """Log of the watermarks committed by loads."""
        return f"{self.root}/waterlines"
