"""Column expressions for validating raw image bytes before decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

THUMBNAIL_SIDE = 8

# Magic bytes of PNG, JPEG and BMP files, and the final chunk of a PNG file.
IMAGE_SIGNATURES = _PNG, _JPEG, _BMP = b"\x89PNG", b"\xff\xd8", b"BM"
_PNG_TRAILER = b"IEND\xaeB`\x82"


def get_image_error(content: Column) -> Column:
    """Return an error message if the bytes cannot be a complete PNG, JPEG or BMP image, otherwise null.

    Decoders silently pad a truncated JPEG, so this checks for a marker that terminates its last scan.
    """
    is_png, is_jpeg, is_bmp = (
        F.startswith(content, F.lit(signature)) for signature in IMAGE_SIGNATURES
    )
    last_scan = F.substring_index(F.decode(content, "ISO-8859-1"), "\xff\xda", -1)
    is_truncated = is_png & ~F.contains(
        content, F.lit(_PNG_TRAILER)
    ) | is_jpeg & ~last_scan.rlike(r"\xFF[^\x00\xC4\xD0-\xD7]")
    return (
        F.when(content.isNull() | (F.length(content) == 0), "the file has no content")
        .when(~(is_png | is_jpeg | is_bmp), "the file is no PNG, JPEG or BMP picture")
        .when(is_truncated, "the picture is cut off")
    )
