"""Declared schemas of the posts dump, the tag list and the derived bridge."""

from __future__ import annotations

from pyspark.sql import types as T

BIGINT = T.LongType()
STRING = T.StringType()
TIMESTAMP = T.TimestampNTZType()

#: The 22 posts columns in dump order, with their declared types.
POSTS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("Id", BIGINT),
    ("PostTypeId", BIGINT),
    ("AcceptedAnswerId", BIGINT),
    ("CreationDate", TIMESTAMP),
    ("Score", BIGINT),
    ("ViewCount", BIGINT),
    ("Body", STRING),
    ("OwnerUserId", BIGINT),
    ("LastEditorUserId", BIGINT),
    ("LastEditDate", TIMESTAMP),
    ("LastActivityDate", TIMESTAMP),
    ("Title", STRING),
    ("Tags", STRING),
    ("AnswerCount", BIGINT),
    ("CommentCount", BIGINT),
    ("FavoriteCount", BIGINT),
    ("ContentLicense", STRING),
    ("ParentId", BIGINT),
    ("ClosedDate", TIMESTAMP),
    ("CommunityOwnedDate", TIMESTAMP),
    ("LastEditorDisplayName", STRING),
    ("OwnerDisplayName", STRING),
]

#: The 5 tags columns in dump order.
TAGS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("Id", BIGINT),
    ("TagName", STRING),
    ("Count", BIGINT),
    ("ExcerptPostId", BIGINT),
    ("WikiPostId", BIGINT),
]

#: The post-to-tag bridge.
BRIDGE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("PostId", BIGINT),
    ("TagId", BIGINT),
    ("TagName", STRING),
]

#: Raw lines of arrival files.
POST_XML_COLUMNS: list[tuple[str, T.DataType]] = [
    ("file", STRING),
    ("line_no", BIGINT),
    ("text", STRING),
]


def struct(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


POSTS_SCHEMA = struct(POSTS_COLUMNS)
TAGS_SCHEMA = struct(TAGS_COLUMNS)
BRIDGE_SCHEMA = struct(BRIDGE_COLUMNS)
POST_XML_SCHEMA = struct(POST_XML_COLUMNS)

POSTS_NAMES = [n for n, _ in POSTS_COLUMNS]
TAGS_NAMES = [n for n, _ in TAGS_COLUMNS]
BRIDGE_NAMES = [n for n, _ in BRIDGE_COLUMNS]

POSTS_BIGINT = [n for n, t in POSTS_COLUMNS if t == BIGINT]
POSTS_TIMESTAMP = [n for n, t in POSTS_COLUMNS if t == TIMESTAMP]
TAGS_BIGINT = [n for n, t in TAGS_COLUMNS if t == BIGINT]

#: Columns the warehouse declares NOT NULL, per table.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "posts": ["PostTypeId", "Score", "Body", "LastActivityDate", "CommentCount", "ContentLicense"],
    "tags": ["TagName", "Count"],
    "posts_tags": ["PostId", "TagId", "TagName"],
}

#: Primary and unique keys of the warehouse tables.
KEYS: dict[str, list[list[str]]] = {
    "posts": [["Id"]],
    "tags": [["Id"], ["TagName"]],
    "posts_tags": [["PostId", "TagId"]],
}

#: Declared references (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("posts", "AcceptedAnswerId", "posts", "Id"),
    ("posts", "ParentId", "posts", "Id"),
    ("tags", "ExcerptPostId", "posts", "Id"),
    ("tags", "WikiPostId", "posts", "Id"),
    ("posts_tags", "PostId", "posts", "Id"),
    ("posts_tags", "TagId", "tags", "Id"),
]

TABLE_SCHEMAS = {"posts": POSTS_SCHEMA, "tags": TAGS_SCHEMA, "posts_tags": BRIDGE_SCHEMA}

#: Post types.
QUESTION = 1
ANSWER = 2
TAG_EXCERPT = 4
TAG_WIKI = 5
