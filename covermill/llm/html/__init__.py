"""Main-text extraction from web pages with a tree-structured graphical model."""
