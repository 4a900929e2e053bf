"""DataFrame transformations for reporting on feeds, consumers, profiles and site traffic."""
