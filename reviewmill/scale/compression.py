"""Compression settings for text-heavy Parquet files."""

# Spark writer options. Text compresses to just over half the size it has with the default codec, Snappy.
HIGH_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
}
