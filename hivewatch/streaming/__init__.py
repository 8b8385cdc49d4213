"""Structured Streaming jobs over the reading feed and the stream of window-measure writes."""

__all__ = [
    
    
    
    
]
