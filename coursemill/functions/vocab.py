"""Closed vocabularies and extension taxonomies.

The four extension taxonomies disagree with each other on purpose (each one
serves a different report), so they are kept separate. Extensions are lower
case and without the dot; the empty string means "no extension".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pre-ingestion audit categories and their minimum healthy size in bytes.
AUDIT_CATEGORIES = {
    "xml": ["xml"],
    "qti": ["qti"],
    "ppt": ["ppt", "pptx"],
    "images": ["png", "jpg", "jpeg", "jfif", "gif", "svg", "webp", "bmp", "ico"],
    "documents": ["pdf", "doc", "docx", "xls", "xlsx", "txt"],
    "videos": ["mp4", "webm", "mov", "avi", "mkv", "ogv", "m4v", "mp3", "wav", "ogg", "m4a"],
    "html": ["html", "htm"],
    "other": ["zip", "csv", "ipynb", "json", "js", "css", "py", "rb"],
    "media": [""],
}
AUDIT_MIN_BYTES = {"qti": 512, "ppt": 512, "documents": 512, "xml": 50, "html": 50,
                   "images": 100, "videos": 100, "media": 1000, "other": 0}

# Package inventory classes (anything else is other_files).
INVENTORY_CLASSES = {
    "modules": ["xml"],
    "pages": ["html", "htm"],
    "images": ["jpg", "jpeg", "png", "gif", "bmp", "svg", "webp"],
    "videos": ["mp4", "avi", "mov", "wmv", "flv", "webm", "mkv"],
    "documents": ["pdf", "doc", "docx", "ppt", "pptx"],
}

# Asset breakdown columns (anything else is other).
BREAKDOWN_CLASSES = {
    "xml": ["xml"],
    "ppt": ["ppt", "pptx"],
    "images": ["png", "jpg", "jpeg", "gif", "svg", "webp", "bmp", "ico"],
    "documents": ["pdf", "doc", "docx", "xls", "xlsx", "txt", "html", "qti"],
    "videos": ["mp4", "webm", "mov", "avi", "mkv"],
}

# Extensions worth re-hosting on the asset store.
UPLOADABLE = {
    "images": ["jpg", "jpeg", "png", "gif", "svg", "webp", "bmp", "ico"],
    "video": ["mp4", "webm", "ogv", "mov", "avi", "mkv"],
    "documents": ["pdf", "doc", "docx", "ppt", "pptx", "xls", "xlsx"],
    "downloads": ["ipynb", "csv", "zip", "txt", "rb", "py", "js", "json"],
}
UPLOADABLE_EXTS = [e for exts in UPLOADABLE.values() for e in exts]
DOWNLOAD_EXTS = UPLOADABLE["downloads"]

# MIME types for uploaded assets, by extension.
MIME_TYPES = {
    "jpg": "image/jpeg", "jpeg": "image/jpeg", "png": "image/png", "gif": "image/gif",
    "svg": "image/svg+xml", "webp": "image/webp", "bmp": "image/bmp", "ico": "image/vnd.microsoft.icon",
    "mp4": "video/mp4", "webm": "video/webm", "ogv": "video/ogg", "mov": "video/quicktime",
    "avi": "video/x-msvideo", "mkv": "video/x-matroska",
    "pdf": "application/pdf", "doc": "application/msword",
    "docx": "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
    "ppt": "application/vnd.ms-powerpoint",
    "pptx": "application/vnd.openxmlformats-officedocument.presentationml.presentation",
    "xls": "application/vnd.ms-excel",
    "xlsx": "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "ipynb": "application/x-ipynb+json", "csv": "text/csv", "zip": "application/zip",
    "txt": "text/plain", "rb": "text/x-ruby", "py": "text/x-python", "js": "text/javascript",
    "json": "application/json", "html": "text/html", "htm": "text/html", "xml": "application/xml",
}

# Question types of the source LMS (all end in _question).
QUESTION_TYPES = [
    "multiple_choice", "true_false", "short_answer", "fill_in_multiple_blanks",
    "multiple_answers", "multiple_dropdowns", "matching", "numerical", "calculated",
    "essay", "file_upload", "text_only", "formula", "categorization", "ordering",
]
# Target question labels by source question type.
QUESTION_LABELS = {
    "multiple_choice_question": "multiple_choice",
    "multiple_answers_question": "multiple_choice",
    "multiple_dropdowns_question": "multiple_choice",
    "short_answer_question": "short_answer",
    "numerical_question": "short_answer",
    "essay_question": "essay",
    "calculated_question": "essay",
    "formula_question": "essay",
    "file_upload_question": "essay",
    "matching_question": "matching",
    "categorization_question": "matching",
    "fill_in_multiple_blanks_question": "fill_in_blank",
    "true_false_question": "true_false",
    "ordering_question": "ordering",
}
# Target status by source workflow state.

SUBMISSION_TYPES = ["online_text_entry", "online_url", "online_upload", "online_quiz",
                    "media_recording", "external_tool", "none"]

# Words in an item title that point at a proctoring tool needing manual setup.
PROCTORING_WORDS = ["respondus", "lockdown", "proctored", "ldb"]
# Words in an image name that make it a generic cover for every deck of a course.
THUMBNAIL_WORDS = ["thumbnail", "thumb", "cover", "preview", "poster"]


def classify(ext: Column, classes: dict, default=None) -> Column:
    """First class whose extension list holds ``ext``; ``default`` otherwise."""
    expr = None
    for name, exts in classes.items():
        cond = ext.isin(*exts)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def lookup(mapping: dict, key: Column) -> Column:
    """Literal-map lookup kept inside the JVM."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.element_at(m, key)
