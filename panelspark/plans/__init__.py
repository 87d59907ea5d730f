"""The energy jobs and analyses; ``jobs`` holds one function per published query."""
