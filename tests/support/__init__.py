"""Sample records and assertions shared by the tests."""
