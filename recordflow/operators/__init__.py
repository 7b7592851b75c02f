"""DataFrame operators over keyed records."""
