"""Shared corpus utilities: Arrow tasks, tokenization, tiling, connected components and file I/O."""
