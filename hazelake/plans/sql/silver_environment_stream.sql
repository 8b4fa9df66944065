SELECT * FROM streamed_environment
