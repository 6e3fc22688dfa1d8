"""Validation of downloaded files before upload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubsync.functions import ColumnOrName, column, first_matching_label, is_true

# A valid PDF starts with the header and has an EOF marker within the last kilobyte.
PDF_HEADER = b"%PDF-"
PDF_END_MARKER = b"%%EOF"
PDF_TRAILER_BYTES = 1024


def classify_pdf_download(http_status: ColumnOrName, content: ColumnOrName) -> Column:
    """Classify a download as ``failed``, ``not_pdf``, ``truncated`` or ``ok``.

    The content is also checked because error pages can be served with HTTP 200.
    """
    trailer = F.substr(
        content, F.greatest(F.length(content) - PDF_TRAILER_BYTES + 1, F.lit(1))
    )
    return first_matching_label(
        {
            "failed": ~is_true(column(http_status) == 200),
            "not_pdf": ~is_true(F.startswith(content, F.lit(PDF_HEADER))),
            "truncated": ~F.contains(trailer, F.lit(PDF_END_MARKER)),
        },
        otherwise="ok",
    )
