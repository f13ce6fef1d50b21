"""Read-only access to the CRM tables across storage backends."""

from funnelmill.sources.crm import Crm, Source, open_crm

__all__ = ["Crm", "Source", "open_crm"]
