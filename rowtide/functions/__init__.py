"""Expression builders for JSON documents, row images, text and epoch times."""
