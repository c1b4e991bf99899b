"""Run configuration of a migration: the old site, destination languages, article rules.

One frozen ``MigrationConfig`` describes a run, the way the migration form does in the
original application.  The defaults describe the sample old site ``http://old.example.org``
and its destination; a real run passes its own values.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import urlsplit


@dataclass(frozen=True)
class Language:
    """A destination language: its code (``xx_YY``) and whether it is active."""

    code: str
    active: bool


@dataclass(frozen=True)
class ArticleRule:
    """Send articles whose category chain contains ``category_id`` to ``target``.

    Rules apply in ``seq`` order; an article taken by one rule is not seen by later ones.
    ``target`` is ``'page'`` or ``'blog'``.
    """

    seq: int
    category_id: int
    target: str


# Destination languages in their list order (code, active).  Lookups walk this order.
DEFAULT_LANGUAGES = (
    Language("en_US", True),
    Language("en_GB", False),
    Language("fr_FR", True),
    Language("de_AT", True),
    Language("de_DE", False),
    Language("vi_VN", True),
    Language("pt_BR", False),
)

# Article rules of the sample run: (seq, category id, target).
DEFAULT_ARTICLE_RULES = (
    ArticleRule(1, 5, "page"),
    ArticleRule(2, 2, "blog"),
    ArticleRule(3, 3, "page"),
    ArticleRule(4, 13, "blog"),
)


def origin_key(url: str) -> tuple[str, str | None, int | None]:
    """Scheme, host and port of ``url``: two addresses with equal ones belong to one site.  Case
    does not matter, and the scheme's usual port is the same as none."""
    parts = urlsplit(url)
    return parts.scheme, parts.hostname, parts.port or {"http": 80, "https": 443}.get(parts.scheme)


def full_origin(domain: str, scheme: str, port: int | None = None) -> str:
    """``domain`` as it is if it has a scheme or is empty, else with ``scheme`` and ``port``."""
    domain = domain.rstrip("/")
    if not domain or "://" in domain:
        return domain
    return f"{scheme}://{domain}" + (f":{port}" if port else "")


@dataclass(frozen=True)
class MigrationConfig:
    """Everything a run needs besides its tables."""

    site_url: str = "http://old.example.org"
    table_prefix: str = "jos_"
    run_id: int = 1
    languages: tuple[Language, ...] = DEFAULT_LANGUAGES
    article_rules: tuple[ArticleRule, ...] = DEFAULT_ARTICLE_RULES
    # Partner and user that stand for unknown authors (the destination's super user).
    default_partner_id: int = 3
    default_user_id: int = 2
    # Host suffix of the video site whose embeds become player frames.
    video_host_suffix: str = "tube.example.com"
    # CSS class set on migrated images (destination theme generation 4).
    image_class: str = "img-fluid img-thumbnail"
    # Domain of the new site, with its scheme if that is not ``destination_scheme``.
    destination_domain: str = "www.new.example.com"
    destination_scheme: str = "https"
    destination_port: int | None = None
    # Domains of the websites that have redirects, by website id.
    website_domains: tuple[tuple[int, str], ...] = (
        (1, "www.new.example.com"), (2, "http://old.example.org"), (3, "shop.example.net:8069"))
    destination_blog_id: int = 1
    destination_blog_name: str = "Our Blog"
    destination_forum_id: int = 1
    destination_forum_name: str = "Help"
    # When true, no invitation is sent to migrated users.
    no_invite: bool = False
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def site_authority(self) -> str:
        """host[:port] of the old site, lower-cased."""
        rest = self.site_url.split("://", 1)[-1]
        return rest.split("/", 1)[0].lower()

    @property
    def destination_origin(self) -> str:
        """Scheme, host and port of the new site; empty without a domain."""
        return full_origin(self.destination_domain, self.destination_scheme, self.destination_port)

    @property
    def address_prefix(self) -> str:
        """What stands before a path of the new site in links from anywhere: its origin, or nothing
        if the old site has the same one."""
        return "" if origin_key(self.destination_origin) == origin_key(self.site_url) else self.destination_origin

    def source_table(self, name: str) -> str:
        """Full source table name as recorded in provenance, e.g. ``jos_content``."""
        return f"{self.table_prefix}{name}"


DEFAULT_CONFIG = MigrationConfig()
