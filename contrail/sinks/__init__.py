"""Report and table writers."""

from contrail.sinks.text import tsv_line, write_tsv, written_files

__all__ = ["tsv_line", "write_tsv", "written_files"]
