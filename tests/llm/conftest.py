import pytest

from shelfrank.llm.license_notices import generate_training_paragraphs
from shelfrank.llm.licenses import fit_license_model
from shelfrank.llm.personal_data import fit_personal_data_model
from shelfrank.llm.personal_data_examples import generate_training_examples
from shelfrank.operators.skew import BROADCAST_ROWS_CONF


@pytest.fixture(scope="session")
def license_model(spark):
    return fit_license_model(generate_training_paragraphs(spark))


@pytest.fixture(scope="session")
def personal_data_model(spark):
    return fit_personal_data_model(generate_training_examples(spark))


@pytest.fixture
def nothing_is_small(configure, tiny_tasks):
    """Disable broadcasting so that small tables use the same shuffle and salted joins as large ones."""
    configure(BROADCAST_ROWS_CONF, -1)
