SELECT * FROM content_metadata
